"""The feed: fetched documents and their features.

A feed document is one poll of the network's GeoJSON service. It lands in
two shapes:

* as tables: a fetch log (``feed_polls``, one row per document) and one row
  per feature (``feed_features``) with the feature's ``properties`` object
  kept as its raw JSON text, so a cut-off document still yields rows;
* as files in a landing folder, one JSON line per document holding the log
  fields and the nested features (see :func:`read_landed`), which is what
  the streaming ingest watches.

Feeds are either ``estaciones`` (a station load) or ``lecturas`` (readings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.json import parse_properties

STATION_FEED = "estaciones"
READING_FEED = "lecturas"
HTTP_OK = 200


def read_polls(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_POLLS).parquet(f"{root.rstrip('/')}/feed_polls.parquet")


def read_features(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_FEATURES).parquet(f"{root.rstrip('/')}/feed_features.parquet")


def distinct_features(features: DataFrame) -> DataFrame:
    """One row per (poll_name, feature_pos).

    A feature delivered twice arrives as identical rows, so whole-row
    ``distinct`` removes the copies. It plans as a hash aggregate with
    map-side combining, where a key-only deduplication would have to sort
    the full rows on both sides of the shuffle.
    """
    return features.select("poll_name", "feature_pos", "coordinates", "properties").distinct()


def polls_of(polls: DataFrame, feed: str, ok_only: bool = False) -> DataFrame:
    p = polls.where(F.col("feed") == feed)
    if ok_only:
        p = p.where(F.col("http_status") == HTTP_OK)
    return p


def feed_features(polls: DataFrame, features: DataFrame, feed: str, dedupe: bool = True) -> DataFrame:
    """Features of successfully fetched polls of one feed, with their poll's times.

    The poll log holds one row per document, so the join is against a
    dimension; the planner broadcasts it while it is small and falls back to
    a shuffle join beyond that.
    """
    ok = polls_of(polls, feed, ok_only=True).select("poll_name", "fetched_at", "landed_at")
    # Copies of a feature share its poll, so keeping the wanted polls first
    # and deduplicating after gives the same rows from a smaller shuffle.
    f = features.select("poll_name", "feature_pos", "coordinates", "properties").join(ok, "poll_name", "inner")
    return f.distinct() if dedupe else f


def reading_features(polls: DataFrame, features: DataFrame, dedupe: bool = True) -> DataFrame:
    return feed_features(polls, features, READING_FEED, dedupe)


def station_features(polls: DataFrame, features: DataFrame, dedupe: bool = True) -> DataFrame:
    return feed_features(polls, features, STATION_FEED, dedupe)


def explode_features(polls: DataFrame, features: DataFrame) -> DataFrame:
    """One row per distinct feature with its poll's log fields (NULL when the poll is unknown)."""
    p = polls.select("poll_name", "feed", "fetched_at", "http_status")
    return distinct_features(features).join(p, "poll_name", "left").select(
        "poll_name", "feature_pos", "feed", "fetched_at", "http_status", "coordinates", "properties"
    )


def scan_polls(polls: DataFrame, features: DataFrame) -> DataFrame:
    """One record per poll with its features in document order.

    A successful poll without features has an empty list; a failed fetch has
    none (NULL). ``truncated`` flags a document marked incomplete or whose
    last feature is not a whole JSON object. Each list holds one fetched
    document, so its size is bounded by what one response can carry.
    """
    items = (
        distinct_features(features)
        .groupBy("poll_name")
        .agg(F.sort_array(F.collect_list(F.struct("feature_pos", "coordinates", "properties"))).alias("items"))
    )
    j = polls.join(items, "poll_name", "left")
    feats = F.when(F.col("http_status") == HTTP_OK, F.coalesce(F.col("items"), F.array().cast(
        "array<struct<feature_pos:bigint,coordinates:array<string>,properties:string>>")))
    last_props = F.element_at(F.col("items"), -1).getField("properties")
    cut = (F.size(F.col("items")) > 0) & parse_properties(last_props).isNull()
    truncated = F.coalesce(F.col("complete") == F.lit(False), F.lit(False)) | F.coalesce(cut, F.lit(False))
    return j.select(
        "poll_name", "feed", "fetched_at", "http_status", feats.alias("features"), truncated.alias("truncated")
    )


def land_documents(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Poll documents in the landing shape: log fields plus nested features.

    Only the features of these polls are moved, and each once: copies of a
    feature fall together where its document is put together.
    """
    items = (
        features.join(polls.select("poll_name"), "poll_name", "left_semi")
        .groupBy("poll_name")
        .agg(F.sort_array(F.collect_set(F.struct("feature_pos", "coordinates", "properties"))).alias("features"))
    )
    return polls.join(items, "poll_name", "left").select(*[f.name for f in schemas.POLL_DOCUMENT.fields])


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed poll documents (JSON lines) with the declared schema.

    When a document carries no ``landed_at`` the file's modification time
    stands in for it.
    """
    df = spark.read.schema(schemas.POLL_DOCUMENT).json(path)
    return with_landing_time(df)


def with_landing_time(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "landed_at", F.coalesce(F.col("landed_at"), F.col("_metadata.file_modification_time"))
    )


def documents_to_tables(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed documents back into the poll log and one row per feature."""
    polls = docs.select(*[f.name for f in schemas.FEED_POLLS.fields])
    feats = docs.select("poll_name", F.explode("features").alias("f")).select(
        "poll_name", "f.feature_pos", "f.coordinates", "f.properties"
    )
    return polls, feats
