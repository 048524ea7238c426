"""Fire weather: how often heat, dryness and wind come together and where, and from where the wind blows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import DECIMAL_TEXT
from ..session import materialize
from ..sources import store
from . import history

# Compass points clockwise from north, in Spanish: O is west.
POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSO", "SO", "OSO", "O", "ONO", "NO", "NNO"]
CALM = "Calma"


@dataclass(frozen=True)
class Limits:
    """What counts as hot, dry and windy, in the feed's units."""

    hotter_than: float = 30.0
    drier_than: float = 30.0
    windier_than: float = 30.0

    def level(self) -> Column:
        """How many of the three limits a reading passes, 0 to 3; a missing value passes none."""
        passed = (
            F.col("temperatura") > self.hotter_than,
            F.col("humedad") < self.drier_than,
            F.col("intensidad_del_viento") > self.windier_than,
        )
        return sum((F.coalesce(p, F.lit(False)).cast("int") for p in passed), F.lit(0))


def regions(spark: SparkSession, root: str) -> DataFrame:
    """``(id_estacion, region)`` of every station row; NULL where it has no jurisdiction or that has no region."""
    t = store.read_store(spark, root, ["estacion", "jurisdiccion_estacion"])
    places = t["jurisdiccion_estacion"].select(
        F.col("id_jurisdiccion_estacion").alias("fk_jurisdiccion_estacion"), "region"
    )
    return t["estacion"].join(places, "fk_jurisdiccion_estacion", "left").select("id_estacion", "region")


def fire_weather_bulletin(spark: SparkSession, root: str, limits: Limits = Limits()) -> DataFrame:
    """Per day and region: the extremes, the highest level any reading reached, and the stations that reached it.

    Readings are reduced to one row per station and day first. Only the
    stations at their region's highest level are then listed, so the list is
    short and no region's readings meet in one place.
    """
    measured = history.reading_history(spark, root).select(
        F.to_date("slot_time").alias("day"), "id_estacion", "temperatura", "humedad", "intensidad_del_viento"
    )
    extremes = (
        F.max("temperatura").alias("temperatura_max"),
        F.min("humedad").alias("humedad_min"),
        F.max("intensidad_del_viento").alias("viento_max"),
    )
    stations = measured.groupBy("day", "id_estacion").agg(*extremes, F.max(limits.level()).alias("level"))
    stations = materialize(stations.join(regions(spark, root), "id_estacion", "left"), "station-days")
    summary = stations.groupBy("day", "region").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.max("temperatura_max").alias("temperatura_max"),
        F.min("humedad_min").alias("humedad_min"),
        F.max("viento_max").alias("viento_max"),
        F.max("level").alias("level"),
    )
    highest = summary.where("level > 0").select("day", F.col("region").alias("of"), "level")
    at_highest = stations.join(highest, ["day", "level"]).where(F.col("region").eqNullSafe(F.col("of")))
    listed = at_highest.groupBy("day", "of").agg(F.sort_array(F.collect_list("id_estacion")).alias("station_ids"))
    same = (summary["day"] == listed["day"]) & summary["region"].eqNullSafe(listed["of"])
    return summary.join(listed, same, "left").select(
        *(summary[c] for c in summary.columns),
        F.coalesce(listed["station_ids"], F.array().cast("array<bigint>")).alias("station_ids"),
    )


def wind_sector(direction: Column) -> Column:
    """The compass point a wind direction means, given in degrees or by name, or ``Calma``; NULL for anything else.

    Halfway between two points is the clockwise one.
    """
    text = F.trim(direction)
    degrees = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    turned = F.pmod(degrees, F.lit(360.0))
    point = F.get(F.array(*map(F.lit, POINTS)), (F.floor(turned / 22.5 + 0.5) % 16).cast("int"))
    named = F.when(F.upper(text).isin(POINTS), F.upper(text)).when(F.upper(text) == CALM.upper(), CALM)
    return F.coalesce(point, named)


def wind_rose(spark: SparkSession, root: str) -> DataFrame:
    """Per station and wind sector: how many readings, their share of the station's, and how strong the wind was.

    Readings without a usable direction make a sector of their own, NULL, so a
    station's shares add up to 1.
    """
    speed = F.col("intensidad_del_viento")
    sectors = (
        history.reading_history(spark, root)
        .groupBy("id_estacion", wind_sector(F.col("direccion_del_viento")).alias("sector"))
        .agg(F.count(F.lit(1)).alias("n_readings"), F.avg(speed.cast("double")).alias("mean_speed"), F.max(speed).alias("max_speed"))
    )
    # At most 18 sectors a station.
    share = F.col("n_readings") / F.sum("n_readings").over(Window.partitionBy("id_estacion"))
    return sectors.select("id_estacion", "sector", "n_readings", share.alias("share"), "mean_speed", "max_speed")
