"""Integrity checks the source database's constraints stood for.

Parquet tables carry no primary or foreign keys, so these jobs find what
the constraints would have refused: NULL or repeated keys, references to
missing parents, codes loaded twice, and readings repeated by unchanged
polls. Every check is an aggregate or an anti-join; none collects a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_violations(df: DataFrame, table: str) -> DataFrame:
    """Repeated or NULL values of a table's first column: ``table_name, key_value, n_rows``."""
    key = df.columns[0]
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return g.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "n_rows"
    )


def primary_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([key_violations(tables[n], n) for n in schemas.STORE])


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, child_table: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent ``pk``."""
    c = child.where(F.col(fk).isNotNull()).select(F.col(child.columns[0]).alias("child_id"), F.col(fk).alias("fk_value"))
    p = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return c.join(p, c["fk_value"] == p["_pk"], "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(fk).alias("fk_column"), "child_id", "fk_value"
    )


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [orphans(tables[c], fk, tables[p], pk, c) for c, fk, p, pk in schemas.FOREIGN_KEYS]
    )


def integrity_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check (8 key checks, 13 reference checks) with the number of bad rows, 0 included."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        g = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = g.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("bad_rows")
        )
        parts.append(
            bad.select(
                F.lit("primary_key").alias("check"),
                F.lit(name).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col("bad_rows").cast("long").alias("bad_rows"),
            )
        )
    for c, fk, p, pk in schemas.FOREIGN_KEYS:
        o = orphans(tables[c], fk, tables[p], pk, c).agg(F.count(F.lit(1)).alias("bad_rows"))
        parts.append(
            o.select(
                F.lit("foreign_key").alias("check"),
                F.lit(c).alias("table_name"),
                F.lit(fk).alias("column_name"),
                F.col("bad_rows").cast("long").alias("bad_rows"),
            )
        )
    return _union(parts)


def code_duplicates(estacion: DataFrame) -> DataFrame:
    """National codes held by several station rows, with their ids and the id readings resolve to."""
    return (
        estacion.where(F.col("codigo_nacional").isNotNull())
        .groupBy("codigo_nacional")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.sort_array(F.collect_list("id_estacion")).alias("station_ids"),
            F.min("id_estacion").alias("kept_id"),
        )
        .where(F.col("n_stations") > 1)
    )


WIND_VALUES = [
    "intensidad_viento_maximo_6h",
    "intensidad_viento_maximo_hoy",
    "intensidad_viento_maximo_manana",
    "direccion_del_viento",
    "intensidad_del_viento",
]


def repeated_wind(vientos: DataFrame) -> DataFrame:
    """(station, slot) pairs with several wind rows; ``identical`` when day and values all agree.

    The compared columns form one struct; all rows agree exactly when its
    minimum equals its maximum (struct order treats NULL fields as equal).
    Two bounded buffers per pair, combined map-side, instead of a set of the
    pair's variants.
    """
    v = vientos.where(F.col("fk_estacion").isNotNull() & F.col("fk_momento").isNotNull())
    compared = F.struct("fk_fecha", *WIND_VALUES)
    return (
        v.groupBy("fk_estacion", "fk_momento")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.min(compared).alias("_lo"),
            F.max(compared).alias("_hi"),
        )
        .where(F.col("n_rows") > 1)
        .select("fk_estacion", "fk_momento", "n_rows", "ids", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def delete_plan(
    estacion: DataFrame, momentos: DataFrame, facts: list[DataFrame], requested: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deleting stations with their slots, unless readings still refer to them.

    ``requested`` holds ``id_estacion``. Deleting a station also deletes the
    slots it owns; readings do not cascade, so a reading that names the
    station or one of its slots blocks the delete. Returns ``(report,
    stations_left, slots_left)``; the report has ``id_estacion, outcome,
    slots_removed, blocking_rows``.
    """
    req = requested.select("id_estacion").distinct()
    slots = momentos.join(req, momentos["fk_estacion"] == req["id_estacion"], "left_semi").select(
        "id_momento", F.col("fk_estacion").alias("owner")
    )
    slot_counts = slots.groupBy("owner").agg(F.count(F.lit(1)).alias("n_slots"))
    blockers = []
    for i, f in enumerate(facts):
        by_station = f.join(req, f["fk_estacion"] == req["id_estacion"], "inner").select(
            F.lit(i).alias("fam"), f["id"].alias("fid"), req["id_estacion"].alias("owner")
        )
        by_slot = f.join(slots, f["fk_momento"] == slots["id_momento"], "inner").select(
            F.lit(i).alias("fam"), f["id"].alias("fid"), slots["owner"]
        )
        blockers += [by_station, by_slot]
    blocking = _union(blockers).distinct().groupBy("owner").agg(F.count(F.lit(1)).alias("blocking_rows"))
    report = (
        req.join(blocking, req["id_estacion"] == blocking["owner"], "left").drop("owner")
        .join(slot_counts, req["id_estacion"] == slot_counts["owner"], "left").drop("owner")
        .select(
            "id_estacion",
            F.coalesce("blocking_rows", F.lit(0)).cast("long").alias("blocking_rows"),
            F.coalesce("n_slots", F.lit(0)).cast("long").alias("n_slots"),
        )
        .select(
            "id_estacion",
            F.when(F.col("blocking_rows") > 0, "blocked").otherwise("deleted").alias("outcome"),
            F.when(F.col("blocking_rows") > 0, F.lit(0).cast("long")).otherwise(F.col("n_slots")).alias("slots_removed"),
            "blocking_rows",
        )
    )
    deleted = report.where(F.col("outcome") == "deleted").select("id_estacion")
    stations_left = estacion.join(deleted, "id_estacion", "left_anti")
    slots_left = momentos.join(deleted, momentos["fk_estacion"] == deleted["id_estacion"], "left_anti")
    return report, stations_left, slots_left
