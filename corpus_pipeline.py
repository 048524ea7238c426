"""A training corpus from raw documents: graded, deduplicated, decontaminated and packed.

Every stage takes all that the one before it kept and returns the columns of
``documents``; the last returns packed sequences. Stages are separated by
written tables, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import decontamination, packing, quality, repeats, simhash
from stationlake.session import materialize


def keep_sound_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text the quality classifier finds poor.

    Without labels of at least two grades, all documents stay. A null or empty
    text is graded like one without any telling words; repeated rows are
    judged each.
    """
    return quality.keep_sound(spark, docs, folder)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents, keep one row: the one with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be
    null; a row without an id is kept only where its whole group has none.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = simhash.near_duplicates(rows, id_col="_row").select("_row", "component_id")
    members = materialize(groups.join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first._row")
    extra = members.join(kept, "_row", "left_anti").select("_row")
    return rows.join(extra, "_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; documents stay, with what remains of them.

    A null text becomes an empty one. A repeated row counts as another copy.
    """
    cut = repeats.remove_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none, repeated rows are judged each."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("matches") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens, with their token ids.

    A null or empty text is a document of one token, which ends it.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), with_ids=True)


STAGES = [
    ("quality", keep_sound_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
