"""Joins of the store's star schema.

Stations, locations and jurisdictions are dimensions; joins against them
are left to the planner, which broadcasts a side while its estimated size is
under the broadcast threshold and shuffles both sides beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def located_stations(estacion: DataFrame, ubicacion: DataFrame) -> DataFrame:
    """Stations with their location; a NULL or dangling location key drops the station."""
    u = ubicacion.select("id_ubicacion_estacion", "latitud", "longitud", "altura")
    return estacion.join(u, estacion["fk_ubicacion_estacion"] == u["id_ubicacion_estacion"], "inner")


def stations_with_jurisdiction(estacion: DataFrame, jurisdiccion: DataFrame) -> DataFrame:
    j = jurisdiccion.select("id_jurisdiccion_estacion", "provincia", "comuna", "region", "numero_region")
    return estacion.join(j, estacion["fk_jurisdiccion_estacion"] == j["id_jurisdiccion_estacion"], "inner")


def with_slot_time(family: DataFrame, momentos: DataFrame) -> DataFrame:
    """Readings with their slot's time of day, joined on the slot id alone.

    The reading keeps its own station and day; the slot's owner and day are
    not carried over.
    """
    m = momentos.select(F.col("id_momento"), F.col("momento"))
    return family.join(m, family["fk_momento"] == m["id_momento"], "inner").drop("id_momento")


def station_day(family: DataFrame, id_estacion: int, id_fecha: int) -> DataFrame:
    """Rows of one station on one day; both filters reach the Parquet scan."""
    return family.where((F.col("fk_estacion") == F.lit(id_estacion)) & (F.col("fk_fecha") == F.lit(id_fecha)))
