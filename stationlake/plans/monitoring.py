"""Watching the network: stations that fall silent, and stations that have changed since they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.latest import top1
from ..session import prepare
from ..sources import feed, store
from . import history, ingest
from .feed_queries import station_attributes

HOURS = 24
ATTRIBUTES = ["nombre_estacion", "latitud", "longitud", "altura", "provincia", "comuna", "region", "numero_region"]


def known_stations(estacion: DataFrame) -> DataFrame:
    """``(id_estacion, nombre_estacion)``: rows sharing a national code are one station, under the lowest id."""
    one = F.coalesce(F.concat(F.lit("code "), "codigo_nacional"), F.concat(F.lit("id "), "id_estacion"))
    return estacion.groupBy(one).agg(
        F.min("id_estacion").alias("id_estacion"), F.min_by("nombre_estacion", "id_estacion").alias("nombre_estacion")
    ).select("id_estacion", "nombre_estacion")


def fed_period(polls: DataFrame) -> tuple[int | None, int | None]:
    """First and last fetch of a reading poll that succeeded, in microseconds; None without one."""
    at = F.unix_micros("fetched_at")
    return tuple(feed.polls_of(polls, feed.READING_FEED, ok_only=True).agg(F.min(at), F.max(at)).first())


def station_silence(spark: SparkSession, root: str, hours: int = HOURS) -> DataFrame:
    """Every stretch of more than ``hours`` without a reading, for each station, within the fed period.

    Time is cut into spans of ``hours``. Two readings within one span are
    never too far apart, so only each span's first and last reading count: a
    station that reports every second is as cheap as one that reports daily.
    """
    prepare(spark)
    start, end = fed_period(feed.read_polls(spark, root))
    allowed = hours * 3_600_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # A copy of a feature changes no first or last reading, so the features' text need not be shuffled to find copies.
    fed = ingest.validated_features(spark, root, dedupe=False).where("reason is null")
    stored = history.timed_readings(spark, root).where("id_estacion is not null and slot_time is not null")
    seen = fed.select(F.col("fk_estacion").alias("id_estacion"), F.unix_micros("observed_at").alias("at")).unionByName(
        stored.select("id_estacion", F.timestamp_diff("MICROSECOND", epoch, "slot_time").alias("at"))
    )
    ends = (
        seen.where(F.col("at").between(F.lit(start), F.lit(end)))
        .groupBy("id_estacion", F.floor(F.col("at") / allowed).alias("span"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .drop("span")
    )
    stations = known_stations(store.read_table(spark, root, "estacion"))
    # The end of the period closes each station's time line, also of those without any reading.
    closing = stations.where(F.lit(start is not None)).select(
        "id_estacion", *(F.lit(end).cast("long").alias(c) for c in ("first", "last")), F.lit(True).alias("ongoing")
    )
    line = ends.withColumn("ongoing", F.lit(False)).unionByName(closing)
    before = F.lag("last").over(Window.partitionBy("id_estacion").orderBy("first", "ongoing"))
    gaps = line.withColumn("since", F.coalesce(before, F.lit(start))).where(F.col("first") - F.col("since") > allowed)
    return gaps.join(stations, "id_estacion").select(
        "id_estacion",
        "nombre_estacion",
        F.timestamp_micros("since").alias("silent_from"),
        F.timestamp_micros("first").alias("silent_to"),
        F.floor((F.col("first") - F.col("since")) / 3_600_000_000).cast("long").alias("silent_hours"),
        "ongoing",
    )


def newest_entries(spark: SparkSession, root: str) -> DataFrame:
    """Each national code's newest acceptable entry in any poll, with its station attributes."""
    polls, features = feed.read_polls(spark, root), feed.read_features(spark, root)
    ok = polls.where(F.col("http_status") == feed.HTTP_OK).select("poll_name", "fetched_at")
    entries = station_attributes(features.join(ok, "poll_name")).select(
        "codigo_nacional", "invalid", "fetched_at", "poll_name", "feature_pos", *ATTRIBUTES
    )
    # Refused entries rank last instead of being filtered out first, which would parse every feature twice.
    newest = [F.asc("invalid"), F.desc("fetched_at"), F.desc("poll_name"), F.desc("feature_pos")]
    return top1(entries, ["codigo_nacional"], newest).where("not invalid and codigo_nacional is not null")


def station_changes(spark: SparkSession, root: str) -> DataFrame:
    """Station rows whose newest feed entry says something else than the store, with the attributes that changed."""
    prepare(spark)
    t = store.read_store(spark, root, ["estacion", "ubicacion_estacion", "jurisdiccion_estacion"])
    stored = (
        t["estacion"]
        .join(t["ubicacion_estacion"].withColumnRenamed("id_ubicacion_estacion", "fk_ubicacion_estacion"), "fk_ubicacion_estacion", "left")
        .join(
            t["jurisdiccion_estacion"].withColumnRenamed("id_jurisdiccion_estacion", "fk_jurisdiccion_estacion"),
            "fk_jurisdiccion_estacion",
            "left",
        )
        .select("id_estacion", "codigo_nacional", F.struct(*ATTRIBUTES).alias("stored"))
    )
    both = stored.join(newest_entries(spark, root), "codigo_nacional")
    changed = [F.when(F.col(a).isNotNull() & ~F.col(a).eqNullSafe(F.col("stored")[a]), F.lit(a)) for a in ATTRIBUTES]
    return (
        both.withColumn("changed", F.array_compact(F.array(*changed)))
        .where(F.size("changed") > 0)
        .select("id_estacion", "codigo_nacional", *ATTRIBUTES, "changed")
    )
