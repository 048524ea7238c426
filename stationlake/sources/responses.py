"""Saved responses of the network's service, read as poll documents.

A response is one file: a JSON object with a ``features`` list, each feature
with its ``geometry`` and ``properties``. Its name starts with the time it was
fetched, such as ``20240329T120000Z_s000.json``. Files of one feed lie together
in a folder. A file is the unit of work, so its size must fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.json import parse_properties, prop
from .feed import HTTP_OK

FETCH_TIME = r"^([0-9]{8}T[0-9]{6}Z)"
# What a response holds, as far as it is read; properties and coordinates are kept as they are written.
RESPONSE = "features array<struct<geometry:struct<coordinates:array<string>>,properties:string>>"
UNREADABLE = "unreadable"


def read_responses(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The folder's files as poll documents of ``feed``, one row per file.

    ``complete`` is false for a file that is not whole JSON or has no features
    list, and it then has no features. A file whose name holds no time has a
    NULL ``fetched_at``.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("poll_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        "value",
    )
    listed = F.schema_of_variant(prop(parse_properties("value"), "features")).startswith("ARRAY")
    fetched = F.try_to_timestamp(F.regexp_extract("poll_name", FETCH_TIME, 1), F.lit("yyyyMMdd'T'HHmmssX"))
    read = files.withColumn("complete", F.coalesce(listed, F.lit(False))).withColumn(
        "found", F.when(F.col("complete"), F.from_json("value", RESPONSE)["features"])
    )
    features = F.transform(
        "found",
        lambda f, i: F.struct(
            i.cast("long").alias("feature_pos"),
            f["geometry"]["coordinates"].alias("coordinates"),
            f["properties"].alias("properties"),
        ),
    )
    columns = {
        "feed": F.lit(feed),
        "fetched_at": fetched,
        "http_status": F.lit(HTTP_OK),
        "features": features,
    }
    return read.withColumns(columns).select(*(f.name for f in schemas.POLL_DOCUMENT.fields))


def unreadable(polls: DataFrame, feed: str) -> DataFrame:
    """One reject for each file of ``feed`` that could not be read; the file itself keeps the text."""
    return polls.where((F.col("feed") == feed) & ~F.col("complete")).select(
        "poll_name",
        F.lit(None).cast("long").alias("feature_pos"),
        "fetched_at",
        F.lit(UNREADABLE).alias("reason"),
        F.lit(None).cast("string").alias("raw"),
    )
