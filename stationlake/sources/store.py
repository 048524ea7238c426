"""The store: eight Parquet tables under one root folder.

Each table lives at ``<root>/<name>.parquet``, a single file or a folder of
part files. Tables are read with their declared schema; a file whose column
types differ fails the read instead of being cast silently.

Fact tables written by this library are partitioned by ``fk_fecha`` and
``batch_id`` so that a batch can be rewritten as a unit: a replayed batch
replaces its own partitions and never adds rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from .. import schemas

FACT_TABLES = ("vientos", "humedad", "temperatura")
# The wide reading table (every reading column plus its origin in the feed).
READINGS_TABLE = "readings"
BATCHED_TABLES = FACT_TABLES + (READINGS_TABLE,)
# Features the ingest refused, with their reason and raw text.
REJECTS_TABLE = "rejects"
# Station-load features a load refused, and all features a load has dealt with, rejected ones included.
STATION_REJECTS_TABLE = "station_rejects"
LOADED_TABLE = "station_features"
TABLES = {**schemas.STORE, READINGS_TABLE: schemas.READINGS}
BATCH_COLUMN = "batch_id"
FACT_PARTITIONS = ("fk_fecha", BATCH_COLUMN)
# Batch name given to rows brought in from an existing export.
IMPORT_BATCH = "import"
# High-water marks of the reading ids: one row per written batch, so the next
# id never needs a scan of the fact history.
ID_MARKS_TABLE = "id_marks"
ID_MARKS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("max_id", T.LongType()),
        T.StructField(BATCH_COLUMN, T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read_schema(name: str) -> T.StructType:
    schema = TABLES[name]
    if name in BATCHED_TABLES:
        schema = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.StringType(), True)])
    return schema


def check_types(spark: SparkSession, root: str, name: str) -> None:
    """Fail when a stored column's physical type differs from the declared one.

    A table emptied by a reset may hold no data file at all; it has nothing
    to check and reads as an empty table of the declared schema.
    """
    try:
        file_schema = spark.read.parquet(table_path(root, name)).schema
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" in str(e):
            return
        raise
    found = {f.name: f.dataType for f in file_schema.fields}
    partition_cols = FACT_PARTITIONS if name in BATCHED_TABLES else ()
    for field in TABLES[name].fields:
        if field.name in partition_cols and field.name in found:
            continue
        got = found.get(field.name)
        if got is None:
            raise ValueError(f"table {name}: column {field.name} is missing")
        if got != field.dataType:
            raise ValueError(
                f"table {name}: column {field.name} is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, root: str, name: str, check: bool = True, with_batch: bool = False) -> DataFrame:
    """Read one store table with its declared schema."""
    if check:
        check_types(spark, root, name)
    df = spark.read.schema(_read_schema(name)).parquet(table_path(root, name))
    cols = [f.name for f in TABLES[name].fields]
    if with_batch and name in BATCHED_TABLES:
        cols = cols + [BATCH_COLUMN]
    return df.select(*cols)


def read_store(spark: SparkSession, root: str, names=None, check: bool = True) -> dict[str, DataFrame]:
    names = list(schemas.STORE) if names is None else names
    return {n: read_table(spark, root, n, check=check) for n in names}


def max_id(df: DataFrame, column: str) -> int:
    """Highest id stored in ``column``, 0 for an empty table."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Append dimension rows; the files appear when the write job commits.

    A rebalance shuffle lets adaptive execution size the files: a few new
    days or stations become one file, a large batch of new slots is written
    by many tasks. (``coalesce(1)`` would also run everything upstream of
    the write in a single task.)
    """
    cols = [f.name for f in schemas.STORE[name].fields]
    df.select(*cols).hint("rebalance").write.mode("append").parquet(table_path(root, name))


def _files(spark: SparkSession, path: str) -> list | None:
    """What lies at a path: a file, or a folder's entries; None if there is nothing."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return list(fs.listStatus(where)) if fs.exists(where) else None


def _plain_files(spark: SparkSession, path: str) -> bool:
    """Whether a table is a file, or has data files of its own beside any partition folders."""
    return any(f.isFile() and not f.getPath().getName().startswith(("_", ".")) for f in _files(spark, path) or ())


def refuse_plain_tables(spark: SparkSession, root: str) -> None:
    """Stop before anything is written to a store whose reading tables are plain exports.

    Partition folders beside plain files would hide the rows in those files
    from every later read.
    """
    for name in BATCHED_TABLES:
        if _plain_files(spark, table_path(root, name)):
            raise ValueError(
                f"table {name} in {root} is a plain export, to which no batch can be added; "
                "bring the export into a new store with import_store and write there"
            )


def write_fact_batch(df: DataFrame, root: str, name: str, batch_id: str) -> None:
    """Write one batch of fact rows, replacing what an earlier run of the same batch wrote.

    Rows are rebalanced on the day first, so each day's partition folder gets
    a few files instead of one from every task; adaptive execution splits a
    day that holds a large share of the batch across several tasks.
    """
    refuse_plain_tables(df.sparkSession, root)
    cols = [f.name for f in TABLES[name].fields]
    (
        df.select(*cols)
        .withColumn(BATCH_COLUMN, F.lit(batch_id))
        .hint("rebalance", FACT_PARTITIONS[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FACT_PARTITIONS)
        .parquet(table_path(root, name))
    )


def record_max_ids(spark: SparkSession, root: str, batch_id: str, values: dict[str, int]) -> None:
    """Record the highest id batch ``batch_id`` wrote to each table; rewriting the batch replaces its marks."""
    (
        spark.createDataFrame([(name, int(value), batch_id) for name, value in values.items()], ID_MARKS)
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(table_path(root, ID_MARKS_TABLE))
    )


def stored_max_ids(spark: SparkSession, root: str, exclude_batch: str | None = None) -> dict[str, int]:
    """Highest id stored in each reading table, not counting batch ``exclude_batch``.

    Stores written by this library keep marks per batch, recorded before
    the batch's fact rows, so this reads one small table instead of the
    reading history; a crash between marks and rows leaves at most a gap in
    the ids, never a repeat. A table without a mark of another batch is
    scanned.
    """
    batch = F.col(BATCH_COLUMN)
    keep = batch.isNull() | (batch != exclude_batch) if exclude_batch is not None else F.lit(True)
    try:
        marks = spark.read.schema(ID_MARKS).parquet(table_path(root, ID_MARKS_TABLE))
        found = {r[0]: r[1] for r in marks.where(keep).groupBy("table_name").agg(F.max("max_id")).collect()}
    except AnalysisException:
        found = {}
    for name in FACT_TABLES:
        if found.get(name) is None:
            found[name] = max_id(read_table(spark, root, name, with_batch=True).where(keep), "id")
    return found


def import_table(df: DataFrame, root: str, name: str) -> None:
    """Write an existing export of a table into a store in this library's layout."""
    if name in FACT_TABLES:
        write_fact_batch(df, root, name, IMPORT_BATCH)
    else:
        cols = [f.name for f in schemas.STORE[name].fields]
        df.select(*cols).write.mode("overwrite").parquet(table_path(root, name))


def _refuse_existing(spark: SparkSession, root: str) -> None:
    for name in schemas.STORE:
        if _files(spark, table_path(root, name)) is not None:
            raise ValueError(f"{root} already has a table {name}; name a folder for a new store")


def create_store(spark: SparkSession, root: str) -> None:
    """Create a new store at ``root`` with eight empty tables."""
    _refuse_existing(spark, root)
    reset_store(spark, root)


def import_store(spark: SparkSession, export: str, root: str) -> None:
    """Bring a whole database export into a new store at ``root``, every row with its ids and values unchanged."""
    _refuse_existing(spark, root)
    for name in schemas.STORE:
        import_table(read_table(spark, export, name), root, name)


def register_views(spark: SparkSession, root: str) -> None:
    """Open the store to SQL: each table becomes a temporary view under its own name, with its declared types."""
    for name in schemas.STORE:
        read_table(spark, root, name).createOrReplaceTempView(name)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.STORE[name])


def reset_store(spark: SparkSession, root: str) -> None:
    """Empty all eight tables, children before parents, keeping their schemas.

    The wide reading table, the rejects and the record of loaded station
    features, where the store has them, are emptied too, so the same feed can
    be loaded again. Each table is overwritten by an empty typed frame; ids handed out after a
    reset start again at 1, since they continue from the stored maximum.
    """
    (
        spark.createDataFrame([], ID_MARKS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(BATCH_COLUMN)
        .parquet(table_path(root, ID_MARKS_TABLE))
    )
    for name, columns, partitions in (
        (READINGS_TABLE, _read_schema(READINGS_TABLE), FACT_PARTITIONS),
        (REJECTS_TABLE, schemas.REJECTS, (BATCH_COLUMN,)),
    ):
        path = table_path(root, name)
        if _files(spark, path) is not None:
            rows = spark.createDataFrame([], columns)
            if BATCH_COLUMN not in rows.columns:
                rows = rows.withColumn(BATCH_COLUMN, F.lit(None).cast("string"))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(path)
    for name in (STATION_REJECTS_TABLE, LOADED_TABLE):
        path = table_path(root, name)
        if _files(spark, path) is not None:
            # Their columns alone: the table itself is what gets overwritten.
            columns = spark.read.parquet(path).schema
            spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite").parquet(path)
    for name in schemas.RESET_ORDER:
        empty = empty_table(spark, name)
        if name in FACT_TABLES:
            empty = empty.withColumn(BATCH_COLUMN, F.lit(None).cast("string"))
            (
                empty.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy(*FACT_PARTITIONS)
                .parquet(table_path(root, name))
            )
        else:
            empty.coalesce(1).write.mode("overwrite").parquet(table_path(root, name))
