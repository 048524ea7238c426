"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A fingerprint's 64 bits are read as a ring of segments. If two fingerprints
differ in at most ``max_bits`` bits, then from some segment on, every chain of
following segments stays within its proportional share of that budget. With 8
segments and 3 bits, some chain starts with two equal segments and has at most
one differing segment among the next three. So equal keys of four segments
find every pair that can link, and only those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import texts
from stationlake.llm.components import connected_components
from stationlake.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 8
SEED = 42
# Shingle hashes added up at a time, which bounds the memory of one long text.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit by majority over the hashes of its word shingles; 0 without words."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    joined, ends = b" ".join(words), ends[-n:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at : min(n, at + BLOCK)].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, fp)`` with the fingerprint as a signed 64-bit number."""
    texts.small_batches(docs.sparkSession)
    rows = texts.id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.text_runs(batches):
            found = [fingerprint(v, shingle_words) for v in values]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int64())], ["id", "fp"])

    return rows.mapInArrow(apply, f"id {kind}, fp long")


def chain_keys(fp: Column, max_bits: int, segments: int = SEGMENTS) -> Column:
    """Keys of which any two fingerprints within ``max_bits`` bits share one.

    A chain starts with the ``exact`` segments whose share of the budget is
    below one bit. Its next segments have a share below two bits, so all but
    one of them are equal; each key leaves one of them out.
    """
    if not 1 <= max_bits < segments:
        raise ValueError(f"max_bits must be between 1 and {segments - 1}")
    width = 64 // segments
    exact = (segments - 1) // max_bits
    reach = min(segments, (2 * segments - 1) // max_bits)
    segment = [F.shiftrightunsigned(fp, width * i).bitwiseAND((1 << width) - 1) for i in range(segments)]
    keys = []
    for start in range(segments):
        for left_out in range(exact, reach):
            chain = [(start + i) % segments for i in range(reach) if i != left_out]
            key = F.lit(len(keys)).cast("long")
            for i in chain:
                key = F.shiftleft(key, width).bitwiseOR(segment[i])
            keys.append(key)
    return F.array(*keys)


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted ``(key, fp, id)`` columns, cut only between keys."""
    rest = [np.empty(0, np.int64)] * 3
    for batch in batches:
        columns = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns)]
        if len(columns[0]):
            cut = np.searchsorted(columns[0], columns[0][-1])
            yield tuple(c[:cut] for c in columns)
            rest = [c[cut:] for c in columns]
    yield tuple(rest)


def _trees(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of linked fingerprints as ``(first member, other members)``, by position.

    Each fingerprint is compared with those not yet in a group, so a group of
    n gives n - 1 links and never all its pairs.
    """
    left = np.arange(len(fps))
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue, members = [root], []
        while queue and len(left):
            near = np.bitwise_count(fps[left] ^ fps[queue.pop()]) <= max_bits
            if near.any():
                members.append(left[near])
                queue.extend(left[near])
                left = left[~near]
        if members:
            yield root, np.concatenate(members)


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ids whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` holds each fingerprint once, as ``(fp, id)``.
    """
    keyed = distinct.select(F.explode(chain_keys(F.col("fp"), max_bits)).alias("key"), "fp", "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, fp, ids in _whole_keys(batches):
            if not len(key):
                continue
            fp = fp.view(np.uint64)
            starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
            sizes = np.diff(starts, append=len(key))
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= max_bits]
            a, b = [ids[pairs]], [ids[pairs + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                for root, members in _trees(fp[start : start + size], max_bits):
                    a.append(np.full(len(members), ids[start + root]))
                    b.append(ids[start + members])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document with an integer id.

    ``component_id`` is the smallest id that can be reached over links; a
    document without links is its own component. Texts without words, null
    ones included, have fingerprint zero and are linked like any other.
    Repeated rows stay repeated. Rows without an id get no component and take
    no part in linking. An empty table gives an empty result; further columns
    are ignored.

    Equal fingerprints are merged before any pairs are sought, so a group of
    copies costs as much as one document.
    """
    marked = materialize(
        fingerprints(docs, shingle_words=shingle_words, id_col=id_col, text_col=text_col), "fingerprints"
    )
    distinct = materialize(
        marked.where("id is not null").groupBy("fp").agg(F.min("id").cast("long").alias("id")), "fingerprints"
    )
    linked = connected_components(near_links(distinct, max_bits), "a", "b")
    named = distinct.join(linked, distinct["id"] == linked["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    rows = marked.join(named, "fp", "left")
    return rows.select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
