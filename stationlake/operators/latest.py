"""Top-1 per group over the reading families.

Each is a ``row_number`` window filtered to rank 1. Spark plans that as a
WindowGroupLimit on both sides of the shuffle: every map task keeps only its
best row per group before anything moves, so a station or slot holding a
large share of all readings costs no more network than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_order() -> list:
    """The order that makes a reading the latest.

    Highest day id, then highest slot id, a NULL key ranking above every
    value (descending order puts NULL first), then highest id.
    """
    return [F.desc_nulls_first("fk_fecha"), F.desc_nulls_first("fk_momento"), F.desc("id")]


def top1(df: DataFrame, partition_cols, order) -> DataFrame:
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_station(family: DataFrame, value_cols) -> DataFrame:
    """The latest row of a reading family for each station (``fk_estacion``, ``id`` and ``value_cols``)."""
    f = family.where(F.col("fk_estacion").isNotNull()).select(
        "fk_estacion", "fk_fecha", "fk_momento", "id", *value_cols
    )
    return top1(f, ["fk_estacion"], latest_order()).select("fk_estacion", "id", *value_cols)


def owned_slots(momentos: DataFrame) -> DataFrame:
    """Each owner's slot with the greatest time of day over all days, ties by highest id."""
    m = momentos.where(F.col("fk_estacion").isNotNull())
    return top1(m, ["fk_estacion"], [F.desc("momento"), F.desc("id_momento")]).select(
        "fk_estacion", "id_momento", "fk_fecha", "momento"
    )


def first_in_slot(family: DataFrame, value_cols) -> DataFrame:
    """The lowest-id row of each slot, whichever station wrote it."""
    f = family.where(F.col("fk_momento").isNotNull()).select("fk_momento", "id", *value_cols)
    return top1(f, ["fk_momento"], [F.asc("id")])
