"""An analysis-ready reading history, and what it says about the network's forecasts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import materialize, prepare
from ..sources import store

KEYS = ("id", "fk_momento", "fk_fecha", "fk_estacion")
VALUES = {n: [f.name for f in schemas.STORE[n].fields if f.name not in KEYS] for n in store.FACT_TABLES}
# Measure: next-day forecast, what it is compared with, and which of a day's values counts.
FORECASTS = {
    "temperatura": ("temperatura_maxima_manana", "temperatura", F.max),
    "humedad": ("humedad_minima_manana", "humedad", F.min),
    "viento": ("intensidad_viento_maximo_manana", "intensidad_del_viento", F.max),
}


def timed_readings(spark: SparkSession, root: str) -> DataFrame:
    """All families' readings in one frame: ``family, id, id_estacion, slot_time`` and a struct of values for each."""
    prepare(spark)
    t = store.read_store(spark, root)
    days = t["fecha"].select(F.col("id_fecha").alias("fk_fecha"), F.to_date("momento").cast("timestamp_ntz").alias("day"))
    # Times are read once per slot, as time since midnight. 24:00:00 is the day's own midnight.
    time = F.concat(F.lit("1970-01-01 "), F.regexp_replace("momento", "^24:", "00:"))
    time = F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    slots = t["momentos"].select(
        F.col("id_momento").alias("fk_momento"), (time - F.lit("1970-01-01").cast("timestamp_ntz")).alias("time")
    )
    # A station loaded several times goes under its lowest id.
    coded = t["estacion"].where("codigo_nacional is not null")
    lowest = coded.groupBy("codigo_nacional").agg(F.min("id_estacion").alias("lowest"))
    stations = coded.join(lowest, "codigo_nacional").select(F.col("id_estacion").alias("fk_estacion"), "lowest")
    readings = None
    for name in store.FACT_TABLES:
        values = [
            (F.struct(*VALUES[other]) if other == name else F.lit(None)).alias(f"{other}_values")
            for other in store.FACT_TABLES
        ]
        part = t[name].select(F.lit(name).alias("family"), *KEYS, *values)
        readings = part if readings is None else readings.unionByName(part)
    return (
        readings.join(days, "fk_fecha", "left")
        .join(slots, "fk_momento", "left")
        .join(stations, "fk_estacion", "left")
        .select(
            "family",
            "id",
            F.coalesce("lowest", "fk_estacion").alias("id_estacion"),
            (F.col("day") + F.col("time")).alias("slot_time"),
            *(f"{name}_values" for name in store.FACT_TABLES),
        )
    )


def unplaced_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings without a station, day or slot time, by family and id; the history leaves them out."""
    return timed_readings(spark, root).where("id_estacion is null or slot_time is null").select("family", "id")


def newest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per station and slot time, each family's values as a struct, NULL where the family has no reading.

    Of repeated readings the one with the highest id counts.
    """
    newest = [
        F.max_by(f"{name}_values", F.when(F.col("family") == name, F.col("id"))).alias(name)
        for name in store.FACT_TABLES
    ]
    placed = timed_readings(spark, root).where("id_estacion is not null and slot_time is not null")
    return placed.groupBy("id_estacion", "slot_time").agg(*newest)


def newest_numbers(spark: SparkSession, root: str, columns: Iterable[str]) -> DataFrame:
    """The rows of :func:`reading_history` with some numeric measurements only.

    Numbers alone are aggregated by hashing, where structs and texts have to
    be sorted.
    """
    family = {c: name for name, values in VALUES.items() for c in values}
    newest = [
        F.max_by(F.col(f"{family[c]}_values")[c], F.when(F.col("family") == family[c], F.col("id"))).alias(c) for c in columns
    ]
    placed = timed_readings(spark, root).where("id_estacion is not null and slot_time is not null")
    return placed.groupBy("id_estacion", "slot_time").agg(*newest)


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """All 13 measurements per station and slot time; of repeated readings the one with the highest id counts.

    Readings that cannot be placed are written to the session's checkpoint
    folder, as :func:`unplaced_readings` lists them.
    """
    materialize(unplaced_readings(spark, root), "unplaced-readings")
    return measurements(newest_readings(spark, root))


def measurements(found: DataFrame) -> DataFrame:
    """The rows of :func:`newest_readings` with one column for each measurement."""
    columns = ["intensidad_viento_maximo_6h", "intensidad_viento_maximo_hoy", "intensidad_viento_maximo_manana"]
    columns += ["direccion_del_viento", "intensidad_del_viento"] + VALUES["humedad"] + VALUES["temperatura"]
    family = {c: name for name, values in VALUES.items() for c in values}
    return found.select("id_estacion", "slot_time", *(F.col(family[c])[c].alias(c) for c in columns))


def forecast_check(spark: SparkSession, root: str) -> DataFrame:
    """Per station and measure: how far the next-day forecasts were from what was then measured."""
    day = F.to_date("slot_time")
    daily = (
        reading_history(spark, root)
        .groupBy("id_estacion", day.alias("day"))
        .agg(
            *(
                F.max_by(forecast, F.when(F.col(forecast).isNotNull(), F.col("slot_time"))).alias(f"{m}_forecast")
                for m, (forecast, _, _) in FORECASTS.items()
            ),
            *(extreme(measured).alias(f"{m}_measured") for m, (_, measured, extreme) in FORECASTS.items()),
        )
    )
    pairs = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"{m}_forecast").cast("double").alias("forecast"),
                    F.col(f"{m}_measured").cast("double").alias("measured"),
                )
                for m in FORECASTS
            )
        )
    )
    values = materialize(daily.select("id_estacion", "day", pairs), "daily-forecasts")
    said = values.where("forecast is not null").select("id_estacion", "measure", F.date_add("day", 1).alias("day"), "forecast")
    seen = values.where("measured is not null").select("id_estacion", "measure", "day", "measured")
    error = F.col("forecast") - F.col("measured")
    return (
        said.join(seen, ["id_estacion", "measure", "day"])
        .groupBy("id_estacion", "measure")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )
