"""Reading ingest: landed polls to day, slot and reading rows.

For every reading poll the ingest

1. files the poll under the day of its UTC fetch date, creating the day
   row if the store lacks it (failed and empty polls included, because the
   day is resolved before the fetch);
2. types each feature's properties, resolves its national code to a
   station and rejects bad features with one reason;
3. numbers the accepted features in arrival order;
4. gives each accepted feature the slot for its (day, time of day),
   creating slots owned by their first writer; and
5. emits one reading row per accepted feature, whose id continues the
   stored wind ids in arrival order. The three family tables take their
   projections of that row.

Everything is a DataFrame plan over the whole feed; the only values taken
to the driver are the stored maximum ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import utc_date
from ..operators import keys, readings
from ..session import materialize, prepare
from ..sources import feed, store


@dataclass
class IngestPlan:
    poll_days: DataFrame  # poll_name, day, id_fecha, created
    new_days: DataFrame  # fecha rows to append
    validated: DataFrame  # every distinct reading feature with its reason, and its raw text if rejected
    numbered: DataFrame  # accepted features with fk_fecha and arrival rank seq
    slot_map: DataFrame  # fk_fecha, momento, fk_momento
    new_slots: DataFrame  # momentos rows to append
    readings: DataFrame  # one row per accepted feature, READING_COLUMNS
    max_ids: dict[str, int]  # highest stored id of each family table
    id_shift: dict[str, int]  # per family table: how far its ids lie above the readings' ids
    rejects: DataFrame  # poll_name, feature_pos, fetched_at, reason, raw


def _materialize(df: DataFrame, on: bool, label: str) -> DataFrame:
    return materialize(df, label) if on else df


def plan_ingest(
    polls: DataFrame,
    features: DataFrame,
    fecha: DataFrame,
    momentos: DataFrame,
    estacion: DataFrame,
    max_ids: dict[str, int],
    *,
    keep_zero: bool = False,
    local_tz: str = "UTC",
    arrival: str = "fetched_at",
    materialize: bool = True,
) -> IngestPlan:
    """Plan the ingest of ``polls``/``features`` on top of the stored dimensions.

    ``arrival`` is the poll column that orders arrival: ``fetched_at`` for a
    batch over landed files, ``landed_at`` for the stream. With
    ``materialize`` the parsed features, the numbered readings and the small
    key tables are checkpointed into the session's checkpoint folder, which
    cuts lineage (a lost executor recomputes from there) and keeps every
    output consistent with one reading of the store.
    """
    max_fecha = store.max_id(fecha, "id_fecha")
    max_momento = store.max_id(momentos, "id_momento")

    reading_polls = feed.polls_of(polls, feed.READING_FEED)
    poll_days = keys.resolve_days(
        reading_polls, fecha, max_fecha, order_col=None if arrival == "fetched_at" else arrival
    )

    feats = feed.reading_features(polls, features, dedupe=False).drop("coordinates")
    parsed = readings.parse_readings(feats, keep_zero=keep_zero, local_tz=local_tz)
    validated = readings.drop_helpers(readings.validate(readings.lookup_stations(parsed, estacion)))
    # Only a rejected feature needs its raw text from here on.
    raw = F.when(F.col("reason").isNotNull(), F.col("properties"))
    validated = validated.withColumn("properties", raw)
    validated = keys.first_copies(validated, "poll_name", "feature_pos", F.col("reason").isNull(), "nth")
    validated = _materialize(validated, materialize, "features")

    accepted = validated.where(F.col("reason").isNull()).drop("properties").join(
        poll_days.select("poll_name", F.col("id_fecha").alias("fk_fecha")), "poll_name", "inner"
    )
    numbered = keys.sequence(
        accepted,
        order_cols=[arrival, "poll_name"],
        pos_col="feature_pos",
        coarse=utc_date(F.col(arrival)),
        rank_col="nth",
    )
    numbered = _materialize(numbered, materialize, "accepted")

    # Written once: every output joins this small map, also after its new slots are appended to the store.
    slot_map, new_slots = keys.resolve_slots(numbered, momentos, max_momento)
    slot_map = _materialize(slot_map, materialize, "slots")
    new_slots = _materialize(new_slots, materialize, "new-slots")

    rows = numbered.join(slot_map, ["fk_fecha", "momento"], "inner").withColumn(
        "id", (F.col("seq") + F.lit(max_ids["vientos"])).cast("long")
    )
    reading_rows = rows.select(*schemas.READING_COLUMNS)
    rejects = validated.where(F.col("reason").isNotNull()).select(
        "poll_name", "feature_pos", "fetched_at", "reason", F.col("properties").alias("raw")
    )
    return IngestPlan(
        poll_days=poll_days,
        new_days=keys.new_day_rows(poll_days),
        validated=validated,
        numbered=numbered,
        slot_map=slot_map,
        new_slots=new_slots,
        readings=reading_rows,
        max_ids=max_ids,
        id_shift={n: max(0, m - max_ids["vientos"]) for n, m in max_ids.items()},
        rejects=rejects,
    )


def family_rows(plan: IngestPlan, name: str) -> DataFrame:
    """The rows one family table gets: ids follow the readings', always above the table's own stored ids."""
    cols = [f.name for f in schemas.STORE[name].fields]
    return plan.readings.withColumn("id", F.col("id") + F.lit(plan.id_shift[name])).select(*cols)


def plan_from_store(
    spark: SparkSession,
    feed_root: str,
    store_root: str,
    *,
    keep_zero: bool = False,
    local_tz: str = "UTC",
    exclude_batch: str | None = None,
    materialize: bool = True,
) -> IngestPlan:
    """Plan the ingest of the feed tables at ``feed_root`` onto the store at ``store_root``."""
    prepare(spark)
    polls = feed.read_polls(spark, feed_root)
    features = feed.read_features(spark, feed_root)
    s = store.read_store(spark, store_root, ["fecha", "momentos", "estacion"])
    return plan_ingest(
        polls,
        features,
        s["fecha"],
        s["momentos"],
        s["estacion"],
        store.stored_max_ids(spark, store_root, exclude_batch),
        keep_zero=keep_zero,
        local_tz=local_tz,
        materialize=materialize,
    )


def commit(plan: IngestPlan, store_root: str, batch_id: str) -> None:
    """Write a planned ingest: days, then slots, then readings and rejects.

    Days and slots are appended only when new, so a replay finds them stored
    and reuses their ids; readings and rejects replace the batch's own
    partitions. Replaying a batch therefore adds nothing.
    """
    store.refuse_plain_tables(plan.readings.sparkSession, store_root)
    store.append_rows(plan.new_days, store_root, "fecha")
    store.append_rows(plan.new_slots, store_root, "momentos")
    _mark(plan, store_root, batch_id)
    for name in store.FACT_TABLES:
        store.write_fact_batch(family_rows(plan, name), store_root, name, batch_id)
    store.write_fact_batch(plan.readings, store_root, store.READINGS_TABLE, batch_id)
    (
        plan.rejects.withColumn(store.BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(store.BATCH_COLUMN)
        .parquet(store.table_path(store_root, store.REJECTS_TABLE))
    )


def _mark(plan: IngestPlan, store_root: str, batch_id: str) -> None:
    """Record the batch's highest ids before its rows are written."""
    n = plan.numbered.agg(F.max("seq")).first()[0]
    if n is not None:
        tops = {name: plan.max_ids["vientos"] + shift + n for name, shift in plan.id_shift.items()}
        store.record_max_ids(plan.numbered.sparkSession, store_root, batch_id, tops)


def ingest(
    spark: SparkSession,
    feed_root: str,
    store_root: str,
    batch_id: str,
    *,
    keep_zero: bool = False,
    local_tz: str = "UTC",
) -> IngestPlan:
    """Ingest the feed tables at ``feed_root`` into the store at ``store_root`` as batch ``batch_id``."""
    store.refuse_plain_tables(spark, store_root)
    plan = plan_from_store(
        spark, feed_root, store_root, keep_zero=keep_zero, local_tz=local_tz, exclude_batch=batch_id
    )
    commit(plan, store_root, batch_id)
    return plan


def read_rejects(spark: SparkSession, store_root: str) -> DataFrame:
    return spark.read.schema(schemas.REJECTS).parquet(store.table_path(store_root, store.REJECTS_TABLE))


# Queries over a folder holding both the feed tables and a store export.


def ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    """New reading rows the whole landed feed adds on top of the stored tables."""
    return plan_from_store(spark, root, root, materialize=True).readings


def ingest_readings_keep_zero(spark: SparkSession, root: str) -> DataFrame:
    """The same ingest, keeping measured zeros instead of nulling them."""
    return plan_from_store(spark, root, root, keep_zero=True, materialize=True).readings


def day_get_or_create(spark: SparkSession, root: str) -> DataFrame:
    """The day id every reading poll is filed under, and whether it is new."""
    return _poll_days(spark, root, root)


def slot_first_writer(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, time of day) in the feed: the first accepted feature, the slot's owner."""
    n = plan_from_store(spark, root, root, materialize=True).numbered
    # The earliest arrival rank per slot comes from a fixed-width hash
    # aggregate; the rank is unique, so joining back on it finds the feature.
    writers = keys.first_writers(n)
    return writers.join(n.select("seq", "poll_name", "feature_pos"), writers["first_seq"] == n["seq"]).select(
        "fk_fecha", "momento", "poll_name", "feature_pos", "fk_estacion"
    )


def slot_get_or_create(spark: SparkSession, root: str) -> DataFrame:
    """The slots the feed needs that the store lacks, with their new ids and owners."""
    return plan_from_store(spark, root, root, materialize=True).new_slots


def slot_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted reading feature's slot id."""
    p = plan_from_store(spark, root, root, materialize=True)
    return p.numbered.join(p.slot_map, ["fk_fecha", "momento"], "inner").select(
        "poll_name", "feature_pos", "fk_fecha", "momento", "fk_momento"
    )


def validated_features(
    spark: SparkSession, root: str, keep_zero: bool = False, local_tz: str = "UTC", dedupe: bool = True
) -> DataFrame:
    """Every distinct reading feature, typed, with its station and reject reason; without ``dedupe`` also its copies."""
    prepare(spark)
    feats = feed.reading_features(feed.read_polls(spark, root), feed.read_features(spark, root), dedupe)
    parsed = readings.parse_readings(feats, keep_zero=keep_zero, local_tz=local_tz)
    estacion = store.read_table(spark, root, "estacion")
    return readings.drop_helpers(readings.validate(readings.lookup_stations(parsed, estacion)))


def row_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct reading feature with its reject reason (NULL when valid)."""
    return validated_features(spark, root).select("poll_name", "feature_pos", "reason")


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted features observed on another UTC date than their poll's fetch."""
    v = validated_features(spark, root).where(F.col("reason").isNull())
    lag = F.floor((F.unix_micros("fetched_at") - F.unix_micros("observed_at")) / F.lit(60_000_000))
    return v.where(utc_date(F.col("observed_at")) != utc_date(F.col("fetched_at"))).select(
        "poll_name", "feature_pos", "observed_at", "fetched_at", lag.cast("long").alias("lag_minutes")
    )


def families_with_feed(spark: SparkSession, root: str, keep_zero: bool = False) -> dict[str, DataFrame]:
    """The three stored families with the rows an ingest of the whole feed would add."""
    plan = plan_from_store(spark, root, root, keep_zero=keep_zero, materialize=True)
    out = {}
    for name in store.FACT_TABLES:
        out[name] = store.read_table(spark, root, name).unionByName(family_rows(plan, name))
    return out


def feed_current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Current conditions over the stored families plus everything the landed reading feed adds."""
    from .queries import current_conditions_of

    fam = families_with_feed(spark, root)
    return current_conditions_of(
        store.read_table(spark, root, "estacion"),
        store.read_table(spark, root, "ubicacion_estacion"),
        fam["vientos"],
        fam["humedad"],
        fam["temperatura"],
    )


def _poll_days(spark: SparkSession, feed_root: str, store_root: str) -> DataFrame:
    """Days of all reading polls, from the poll log and the day table alone."""
    fecha = store.read_table(spark, store_root, "fecha")
    polls = feed.polls_of(feed.read_polls(spark, feed_root), feed.READING_FEED)
    return keys.resolve_days(polls, fecha, store.max_id(fecha, "id_fecha"))


def append_new_days(spark: SparkSession, feed_root: str, store_root: str) -> DataFrame:
    """Append a day row for every UTC fetch date of a reading poll that the store lacks.

    Any poll counts, failed or empty, because the day is resolved before
    the fetch. The new rows are checkpointed and appended as one file; a
    second run finds them stored and appends nothing. Returns the rows
    appended.
    """
    prepare(spark)
    new = materialize(keys.new_day_rows(_poll_days(spark, feed_root, store_root)), "days")
    store.append_rows(new, store_root, "fecha")
    return new


def append_wind_batch(spark: SparkSession, feed_root: str, store_root: str, batch_id: str) -> DataFrame:
    """Write the wind rows of the feed's ingest as batch ``batch_id``; rewriting the batch replaces it."""
    plan = plan_from_store(spark, feed_root, store_root, exclude_batch=batch_id)
    rows = family_rows(plan, "vientos")
    _mark(plan, store_root, batch_id)
    store.write_fact_batch(rows, store_root, "vientos", batch_id)
    return rows


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected reading features per successful poll and reason, to watch feed quality over time.

    One row per (poll, reason) with at least one reject; polls are counted
    as landed, copies of a feature once.
    """
    v = validated_features(spark, root)
    return (
        v.where(F.col("reason").isNotNull())
        .groupBy("poll_name", "fetched_at", "reason")
        .agg(F.count(F.lit(1)).alias("n_features"))
    )
