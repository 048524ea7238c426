"""Integrity reports over a store folder, and deletes that respect references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit
from ..session import materialize, prepare
from ..sources import store


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    prepare(spark)
    return store.read_store(spark, root)


def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated first-column keys in every store table."""
    return audit.primary_key_audit(_tables(spark, root))


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-NULL foreign key points at no parent, over all thirteen references."""
    return audit.foreign_key_audit(_tables(spark, root))


def store_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bad-row counts of the 21 key and reference checks, zeros included."""
    return audit.integrity_counts(_tables(spark, root))


def station_code_duplicates(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return audit.code_duplicates(store.read_table(spark, root, "estacion"))


def repeated_readings(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return audit.repeated_wind(store.read_table(spark, root, "vientos"))


def delete_stations(spark: SparkSession, store_root: str, requested: DataFrame) -> DataFrame:
    """Delete the requested stations and their slots where no reading refers to them.

    Blocked stations and their slots stay. The surviving station and slot
    tables are checkpointed before they replace the stored ones, since the
    rewrite overwrites the files they were read from. Returns the report.
    """
    prepare(spark)
    t = store.read_store(spark, store_root, ["estacion", "momentos", "vientos", "humedad", "temperatura"])
    report, stations_left, slots_left = audit.delete_plan(
        t["estacion"], t["momentos"], [t["vientos"], t["humedad"], t["temperatura"]], requested
    )
    report = materialize(report, "delete-report")
    stations_left = materialize(stations_left, "stations")
    slots_left = materialize(slots_left, "slots")
    stations_left.write.mode("overwrite").parquet(store.table_path(store_root, "estacion"))
    slots_left.write.mode("overwrite").parquet(store.table_path(store_root, "momentos"))
    return report


def delete_nameless_stations(spark: SparkSession, store_root: str) -> DataFrame:
    """Delete every station without a name, as far as references allow."""
    e = store.read_table(spark, store_root, "estacion")
    return delete_stations(spark, store_root, e.where(F.col("nombre_estacion").isNull()).select("id_estacion"))
