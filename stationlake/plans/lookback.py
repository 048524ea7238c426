"""Looking back: what stations showed at past instants, and how a new reading compares with their history."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..session import checkpoint_dir, prepare
from ..sources import store
from . import history, ingest
from .monitoring import known_stations

DEFAULT_TIME = "16:00:00"
HOUR = 3_600_000_000
SHOWN = {
    "vientos": ("viento_time", ["direccion_del_viento", "intensidad_del_viento"]),
    "humedad": ("humedad_time", ["humedad"]),
    "temperatura": ("temperatura_time", ["temperatura"]),
}
# Measure of a reading, and the name of its share.
JUDGED = {"temperatura": "temperatura_share", "humedad": "humedad_share", "intensidad_del_viento": "viento_share"}
# Size of a quantile sketch, whose ranks are off by about 0.3%, and the number of steps in which shares are told.
SKETCH = 1000
STEPS = 200
# Steps that are skipped at once when a value's place among them is sought; a divisor of their number.
STRIDE = 20


def _micros(at: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(at))


def conditions_at_instants(spark: SparkSession, root: str, instants: Iterable[datetime] | None = None) -> DataFrame:
    """Every station's last wind, humidity and temperature reading until each of the given UTC times.

    By default 16:00 on every date in the day table. Readings and instants are
    merged in time order. Before that, only a station's last reading of each
    hour, and the last before each instant within it, are kept, so a station
    with very many readings brings no more rows than any other.
    """
    prepare(spark)
    if instants is None:
        days = store.read_table(spark, root, "fecha").where("momento is not null")
        at = F.concat_ws(" ", F.date_format("momento", "yyyy-MM-dd"), F.lit(DEFAULT_TIME)).cast("timestamp_ntz")
        asked = days.select(at.alias("instant")).distinct()
    else:
        asked = spark.createDataFrame([(i,) for i in sorted(set(instants))], "instant timestamp_ntz")
    asked = asked.withColumn("at", _micros("instant"))
    hours = asked.groupBy(F.floor(F.col("at") / HOUR).alias("hour")).agg(F.sort_array(F.collect_list("at")).alias("marks"))

    readings = history.newest_readings(spark, root).withColumn("at", _micros("slot_time"))
    readings = readings.withColumn("hour", F.floor(F.col("at") / HOUR)).join(hours, "hour", "left")
    ahead = F.get(F.filter("marks", lambda m: m >= F.col("at")), F.lit(0))
    latest = [
        F.max_by(F.struct(F.col("slot_time").alias("time"), *(F.col(name)[v].alias(v) for v in values)), F.when(F.col(name).isNotNull(), F.col("at"))).alias(name)
        for name, (_, values) in SHOWN.items()
    ]
    thinned = readings.groupBy("id_estacion", "hour", ahead.alias("ahead")).agg(F.max("at").alias("at"), *latest)

    # The answer has a row for every station and instant, so this is its size and not a detour.
    stations = known_stations(store.read_table(spark, root, "estacion")).select("id_estacion")
    line = thinned.drop("hour", "ahead").unionByName(stations.crossJoin(asked), allowMissingColumns=True)
    until = Window.partitionBy("id_estacion").orderBy("at", F.asc_nulls_first("instant")).rowsBetween(Window.unboundedPreceding, 0)
    found = line.select("id_estacion", "instant", *(F.last(name, ignorenulls=True).over(until).alias(name) for name in SHOWN))
    columns = [c for name, (time, values) in SHOWN.items() for c in (*(F.col(name)[v].alias(v) for v in values), F.col(name)["time"].alias(time))]
    return found.where("instant is not null").select("id_estacion", "instant", *columns)


def season(day: Column) -> Column:
    """0 for December to February, 1 for March to May, 2 for June to August, 3 for September to November."""
    return F.floor((F.month(day) % 12) / 3).cast("int")


def add_history(rows: DataFrame, summaries: str) -> None:
    """Summarise reading-history rows by station and day into the table at ``summaries``.

    A day that is summarised again replaces its summary. Each holds the number
    of rows and a quantile sketch for every judged measure.
    """
    sketches = [F.kll_sketch_agg_float(m, F.lit(SKETCH)).alias(m) for m in JUDGED]
    counts = [F.count(m).alias(f"n_{m}") for m in JUDGED]
    daily = rows.groupBy("id_estacion", F.to_date("slot_time").alias("day")).agg(F.count(F.lit(1)).alias("n"), *counts, *sketches)
    (
        daily.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(summaries)
    )


def judge(readings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Where each reading lies among its station's readings of the season, from the summaries alone."""
    some = {m: F.when(F.col(f"n_{m}") > 0, F.col(m)) for m in JUDGED}
    some_at_all = [F.sum(f"n_{m}").alias(f"n_{m}") for m in JUDGED]
    merged = summaries.groupBy("id_estacion", season(F.col("day")).alias("season")).agg(
        F.sum("n").alias("n_history"), *(F.kll_merge_agg_float(some[m], F.lit(SKETCH)).alias(m) for m in JUDGED), *some_at_all
    )
    # Every half percent of the history, from which a value's share can be counted off.
    ranks = F.array(*(F.lit(i / STEPS) for i in range(1, STEPS + 1)))
    merged = merged.select(
        "id_estacion",
        "season",
        "n_history",
        *(F.when(F.col(f"n_{m}") > 0, F.kll_sketch_get_quantile_float(m, ranks)).alias(f"{m}_steps") for m in JUDGED),
    )
    # The last of every few steps; steps ascend, so these tell which few a value lies among.
    marks = [F.filter(f"{m}_steps", lambda _, i: i % STRIDE == STRIDE - 1).alias(f"{m}_marks") for m in JUDGED]
    merged = merged.select("*", *marks)
    rows = readings.withColumn("season", season(utc_date(F.col("observed_at"))))

    def share(measure: str) -> Column:
        lower = lambda steps: F.size(F.filter(steps, lambda step: step < F.col(measure)))
        skipped = lower(F.col(f"{measure}_marks")) * STRIDE
        below = (skipped + lower(F.slice(f"{measure}_steps", skipped + 1, STRIDE))) / STEPS
        return F.when(F.col(f"{measure}_steps").isNotNull() & F.col(measure).isNotNull(), below)

    shares = [share(m).alias(name) for m, name in JUDGED.items()]
    return rows.join(merged, ["id_estacion", "season"], "left").select(
        "id", "id_estacion", "observed_at", F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history"), *shares
    )


def unusual_readings(spark: SparkSession, root: str) -> DataFrame:
    """What share of its station's stored readings of the season each newly fed reading exceeds, per measure."""
    prepare(spark)
    summaries = f"{checkpoint_dir(spark).rstrip('/')}/stationlake-summaries-{uuid.uuid4().hex}"
    add_history(history.newest_numbers(spark, root, JUDGED), summaries)
    fed = ingest.ingest_readings(spark, root).withColumnRenamed("fk_estacion", "id_estacion")
    return judge(fed.select("id", "id_estacion", "observed_at", *JUDGED), spark.read.parquet(summaries))
