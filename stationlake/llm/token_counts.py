"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in Arrow batches and only the lengths leave the worker. A
task encodes runs of about equal bytes, so a few very long texts cost no more
memory than many short ones. Longer texts are cut where the byte-level
splitting rule starts a new token anyway: before a single space between two
visible characters. The pieces' counts then add up to the whole text's count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationlake.llm import texts

PIECE_CHARS = 50_000
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
VOCABULARY = "byte_bpe_50k.json"


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    out, start = [], 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        out.append(text[start : cut.start()])
        start = cut.start()
    out.append(text[start:])
    return out


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
) -> DataFrame:
    """Bytes and tokens of each text: ``(doc_id, n_bytes, n_tokens, over_limit)``.

    ``vocabulary`` is the path of a byte-level BPE file, readable on every
    executor. No begin, end or padding tokens are added; a special token
    spelled out in a text counts as that one token. A null or empty text has
    no bytes and no tokens. Repeated rows are counted each; an empty table
    gives an empty result; further columns are ignored.
    """
    texts.small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for part, values in texts.text_runs(batches):
            cut = [pieces(v) for v in values]
            lengths = iter(
                [len(e) for e in tokenizer.encode_batch_fast([p for c in cut for p in c], add_special_tokens=False)]
            )
            n_tokens = [sum(next(lengths) for _ in c) for c in cut]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": part.column(0),
                    "n_bytes": pa.array([len(v.encode()) for v in values], pa.int64()),
                    "n_tokens": pa.array(n_tokens, pa.int64()),
                    "over_limit": pa.array([n > limit for n in n_tokens], pa.bool_()),
                }
            )

    rows = texts.id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed(
        "id", id_col
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, flagging those longer than 512 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
