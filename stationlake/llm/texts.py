"""Feeding whole texts to Python in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Text held by one step of a task, in bytes; a single longer text is still taken whole.
RUN_BYTES = 1 << 20


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Keep Arrow batches of whole texts small, so a worker holds a few megabytes at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def text_runs(
    batches: Iterator[pa.RecordBatch], column: str = "text", run_bytes: int = RUN_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into runs of about ``run_bytes`` of text; a null text reads as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        start = held = 0
        for end, size in enumerate(sizes, 1):
            held += size
            if held >= run_bytes or end == len(sizes):
                part = batch.slice(start, end - start)
                yield part, [t or "" for t in texts.slice(start, end - start).to_pylist()]
                start, held = end, 0


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator needs, under fixed names, whatever else the table holds."""
    return docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
