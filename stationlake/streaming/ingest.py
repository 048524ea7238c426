"""Reading ingest as a Structured Streaming query.

Landed poll documents (one JSON line per poll, see
:func:`stationlake.sources.feed.read_landed`) are read from a landing folder
in landing order. Each micro-batch runs the batch ingest plan with arrival
ordered by ``landed_at`` and commits days, slots, readings and rejects to
the store. The stream's checkpoint records which files were taken; the
store writes are repeatable per micro-batch (dimensions are appended only
when missing, facts replace their batch partitions, and the maximum reading
id ignores the batch being written), so a replayed micro-batch adds
nothing and a restart continues the numbering from what is stored.

There is no watermark and nothing is dropped for lateness: a poll that
lands late is filed under the UTC date of its fetch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from .. import schemas
from ..operators import latest
from ..plans import ingest as batch
from ..plans.queries import current_conditions_of
from ..session import checkpoint_dir, prepare
from ..sources import feed, store


def batch_name(prefix: str, epoch_id: int) -> str:
    """Store batch id of a micro-batch; the prefix keeps streams with different checkpoints apart."""
    return f"{prefix}-{epoch_id:010d}"


def ingest_micro_batch(
    spark: SparkSession,
    docs: DataFrame,
    store_root: str,
    batch_id: str,
    keep_zero: bool = False,
    local_tz: str = "UTC",
) -> batch.IngestPlan:
    """Ingest one micro-batch of landed documents into the store."""
    polls, feats = feed.documents_to_tables(docs)
    s = store.read_store(spark, store_root, ["fecha", "momentos", "estacion"])
    plan = batch.plan_ingest(
        polls,
        feats,
        s["fecha"],
        s["momentos"],
        s["estacion"],
        store.stored_max_ids(spark, store_root, batch_id),
        keep_zero=keep_zero,
        local_tz=local_tz,
        arrival="landed_at",
        materialize=True,
    )
    batch.commit(plan, store_root, batch_id)
    return plan


def start(
    spark: SparkSession,
    landing: str,
    store_root: str,
    checkpoint_location: str,
    *,
    batch_prefix: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    keep_zero: bool = False,
    local_tz: str = "UTC",
    after_batch: Callable[[SparkSession, int, batch.IngestPlan, str], None] | None = None,
) -> StreamingQuery:
    """Start ingesting poll documents as they land in ``landing``.

    ``after_batch`` runs after each committed micro-batch, for example to
    refresh a derived answer (see :class:`CurrentConditions`).
    """
    prepare(spark)
    checkpoint_dir(spark)
    reader = spark.readStream.schema(schemas.POLL_DOCUMENT).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = feed.with_landing_time(reader.json(landing))

    def run(batch_df: DataFrame, epoch_id: int) -> None:
        name = batch_name(batch_prefix, epoch_id)
        plan = ingest_micro_batch(batch_df.sparkSession, batch_df, store_root, name, keep_zero, local_tz)
        if after_batch is not None:
            after_batch(batch_df.sparkSession, epoch_id, plan, name)

    writer = docs.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_readings(spark: SparkSession, store_root: str, batch_prefix: str) -> DataFrame:
    """The full reading rows the stream with ``batch_prefix`` wrote."""
    t = store.read_table(spark, store_root, store.READINGS_TABLE, with_batch=True, check=False)
    return t.where(F.col(store.BATCH_COLUMN).startswith(batch_prefix + "-")).drop(store.BATCH_COLUMN)


class CurrentConditions:
    """Keeps the current-conditions answer up to date as micro-batches commit.

    State is each station's latest row per family, a table of at most one
    row per station and family. After a micro-batch only that batch's
    readings are reduced to per-station latest rows and merged with the
    previous state, so each refresh costs the batch plus the station count,
    never the reading history. State versions live under ``state_root`` as
    ``v=<epoch>``; a replayed epoch rewrites its own version. The answer is
    rewritten after every micro-batch at ``<state_root>/answer``.
    """

    FAMILY_VALUES = {
        "vientos": ["direccion_del_viento", "intensidad_del_viento"],
        "humedad": ["humedad"],
        "temperatura": ["temperatura"],
    }

    def __init__(self, store_root: str, state_root: str):
        self.store_root = store_root
        self.state_root = state_root.rstrip("/")

    def _state_path(self, family: str, version: int) -> str:
        return f"{self.state_root}/{family}/v={version}"

    def _reduce(self, rows: DataFrame, family: str) -> DataFrame:
        cols = ["fk_estacion", "fk_fecha", "fk_momento", "id"] + self.FAMILY_VALUES[family]
        r = rows.where(F.col("fk_estacion").isNotNull()).select(*cols)
        return latest.top1(r, ["fk_estacion"], latest.latest_order())

    def _previous(self, spark: SparkSession, family: str, epoch_id: int, batch_id: str) -> DataFrame:
        """State before this micro-batch: the previous version, else rebuilt once from the store."""
        try:
            return spark.read.parquet(self._state_path(family, epoch_id - 1))
        except AnalysisException:
            stored = store.read_table(spark, self.store_root, family, with_batch=True, check=False)
            batch_col = F.col(store.BATCH_COLUMN)
            return self._reduce(stored.where(batch_col.isNull() | (batch_col != batch_id)), family)

    def after_batch(self, spark: SparkSession, epoch_id: int, plan: batch.IngestPlan, batch_id: str) -> None:
        states = {}
        for family in self.FAMILY_VALUES:
            merged = self._reduce(
                self._previous(spark, family, epoch_id, batch_id).unionByName(
                    plan.readings.select(*self._reduce_cols(family))
                ),
                family,
            )
            merged.write.mode("overwrite").parquet(self._state_path(family, epoch_id))
            states[family] = spark.read.parquet(self._state_path(family, epoch_id))
        answer = current_conditions_of(
            store.read_table(spark, self.store_root, "estacion"),
            store.read_table(spark, self.store_root, "ubicacion_estacion"),
            states["vientos"],
            states["humedad"],
            states["temperatura"],
        )
        answer.write.mode("overwrite").parquet(f"{self.state_root}/answer")

    def _reduce_cols(self, family: str) -> list[str]:
        return ["fk_estacion", "fk_fecha", "fk_momento", "id"] + self.FAMILY_VALUES[family]

    def answer(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.state_root}/answer").orderBy(
            F.asc_nulls_last("nombre_estacion"), F.asc("id_estacion")
        )
