"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs.

    * Feed objects that repeat a key keep the last value, as JSON parsers
      in the feed's producer do, instead of failing the parse.
    * Adaptive execution stays on so joins against dimensions that turn out
      small at run time become broadcasts, and skewed partitions are split.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage write there; a job never invents a folder of
    its own, so on a cluster this is always shared storage.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors share"
        )
    return d


def materialize(df, label: str = "stage"):
    """Write ``df`` as a Parquet table under the checkpoint folder and return it read back.

    This cuts lineage the way ``checkpoint()`` does, but in one job and in a
    columnar layout that later stages prune and filter. A lost executor
    recomputes nothing upstream: the table is on shared storage. Each call
    writes a new folder of its own.
    """
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stationlake-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
