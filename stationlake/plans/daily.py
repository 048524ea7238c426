"""A gap-free daily series for every station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.nearest import nearest
from ..session import materialize, prepare
from ..sources import store
from . import history
from .monitoring import known_stations


def positions(spark: SparkSession, root: str) -> DataFrame:
    """``(id_estacion, lat, lon)`` of every station row; both NULL where either is missing."""
    t = store.read_store(spark, root, ["estacion", "ubicacion_estacion"])
    places = t["ubicacion_estacion"].select(
        F.col("id_ubicacion_estacion").alias("fk_ubicacion_estacion"),
        F.when(F.col("longitud").isNotNull(), F.col("latitud")).cast("double").alias("lat"),
        F.when(F.col("latitud").isNotNull(), F.col("longitud")).cast("double").alias("lon"),
    )
    return t["estacion"].join(places, "fk_ubicacion_estacion", "left").select("id_estacion", "lat", "lon")


def daily_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each day's highest temperature, lowest humidity and strongest wind for every station, silent ones included.

    A station without a value of its own takes that of the nearest station
    which has one for the day; ``source_id`` and ``distance_km`` say which.
    """
    prepare(spark)
    stations = known_stations(store.read_table(spark, root, "estacion")).select("id_estacion")
    measured = history.reading_history(spark, root).join(stations, "id_estacion", "left_semi")
    extremes = [extreme(column).alias(measure) for measure, (_, column, extreme) in history.FORECASTS.items()]
    own = materialize(measured.groupBy("id_estacion", F.to_date("slot_time").alias("day")).agg(*extremes), "station-days")

    # The answer has a row for every station and day, so this is its size and not a detour.
    every = stations.crossJoin(own.select("day").distinct()).join(own, ["id_estacion", "day"], "left")
    each = F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in history.FORECASTS)))
    series = materialize(every.select("id_estacion", "day", each).join(positions(spark, root), "id_estacion"), "daily-series")
    known = series.where("value is not null")
    filled = nearest(
        series.where("value is null").drop("value"), known.where("lat is not null"), ["day", "measure"], "id_estacion", "value"
    )
    columns = ["id_estacion", "day", "measure", "value"]
    itself = known.select(*columns, F.col("id_estacion").alias("source_id"), F.lit(0.0).alias("distance_km"))
    return itself.unionByName(filled.select(*columns, F.col("source").alias("source_id"), "distance_km"))
