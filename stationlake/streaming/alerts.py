"""Fire-weather alerts as polls stream in: one per station and time, never repeated.

The alerts table is the stream's memory. A micro-batch finds its first alarming
reading for each station and time and drops those that earlier batches have
alerted on; it reads only the days it has readings for. Each micro-batch writes
its own partitions, so one that runs again after a crash replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from .. import schemas
from ..functions.time import utc_date
from ..operators import readings
from ..plans.fire_weather import Limits
from ..session import checkpoint_dir, materialize, prepare
from ..sources import feed, store
from .ingest import batch_name

KEYS = ["id_estacion", "observed_at"]
ALERTS = T.StructType(
    [
        T.StructField("id_estacion", schemas.L),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("level", schemas.I),
        T.StructField("temperatura", schemas.F32),
        T.StructField("humedad", schemas.F32),
        T.StructField("intensidad_del_viento", schemas.F32),
        T.StructField("poll_name", schemas.S),
        T.StructField("feature_pos", schemas.L),
    ]
)
PARTITIONS = [T.StructField("day", T.DateType()), T.StructField(store.BATCH_COLUMN, schemas.S)]
MIN_LEVEL = 2


def _stored(spark: SparkSession, alerts_root: str) -> DataFrame:
    schema = T.StructType([*ALERTS.fields, *PARTITIONS])
    try:
        return spark.read.schema(schema).parquet(alerts_root)
    except AnalysisException:  # nothing has been alerted on yet
        return spark.createDataFrame([], schema)


def first_alarms(docs: DataFrame, estacion: DataFrame, limits: Limits, min_level: int) -> DataFrame:
    """Of the readings in these poll documents that reach ``min_level``: the first to land for each station and time."""
    # Copies of a feature are equally early, so the features' text need not be shuffled to find them.
    features = feed.reading_features(*feed.documents_to_tables(docs), dedupe=False)
    checked = readings.drop_helpers(readings.validate(readings.lookup_stations(readings.parse_readings(features), estacion)))
    checked = checked.select(
        F.col("fk_estacion").alias("id_estacion"), "observed_at", "reason", "landed_at", *ALERTS.names[3:], limits.level().alias("level")
    )
    # Written before it is filtered, so that no feature is parsed a second time for the filter.
    alarming = materialize(checked, "alert-readings").where((F.col("level") >= min_level) & F.col("reason").isNull())
    landed = F.struct("landed_at", "poll_name", "feature_pos")
    first = alarming.groupBy(*KEYS).agg(F.min_by(F.struct(*ALERTS.names[2:]), landed).alias("first"))
    return first.select(*KEYS, "first.*")


def alert(docs: DataFrame, estacion: DataFrame, alerts_root: str, batch_id: str, limits: Limits, min_level: int) -> None:
    """Add the alerts that these poll documents give rise to, as batch ``batch_id``."""
    spark = docs.sparkSession
    found = first_alarms(docs, estacion, limits, min_level).withColumn("day", utc_date(F.col("observed_at")))
    found = materialize(found, "alerts")
    earlier = _stored(spark, alerts_root).where(F.col(store.BATCH_COLUMN) != batch_id)
    earlier = earlier.join(found.select("day").distinct(), "day", "left_semi").select(*KEYS)
    (
        found.join(earlier, KEYS, "left_anti")
        .withColumn(store.BATCH_COLUMN, F.lit(batch_id))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", store.BATCH_COLUMN)
        .parquet(alerts_root)
    )


def start(
    spark: SparkSession,
    landing: str,
    store_root: str,
    alerts_root: str,
    checkpoint_location: str,
    *,
    limits: Limits = Limits(),
    min_level: int = MIN_LEVEL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start alerting on poll documents as they land in ``landing``.

    Stations are those of the store. Nothing is dropped for lateness; the
    alerts do not depend on how polls are grouped into micro-batches.
    """
    prepare(spark)
    checkpoint_dir(spark)
    reader = spark.readStream.schema(schemas.POLL_DOCUMENT).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def run(docs: DataFrame, epoch_id: int) -> None:
        estacion = store.read_table(docs.sparkSession, store_root, "estacion")
        alert(docs, estacion, alerts_root, batch_name("alerts", epoch_id), limits, min_level)

    writer = feed.with_landing_time(reader.json(landing)).writeStream.foreachBatch(run)
    writer = writer.option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """All alerts so far."""
    return _stored(spark, alerts_root).select(*ALERTS.names)
