"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes ends a piece wherever it takes a
certain value, so pieces are set by content and an edit changes only the
pieces it touches. Each piece adds one character to the document's signature.
Block sizes are powers of two, and every text gets the smallest one that cuts
it into at most ``PIECES`` pieces. A fingerprint has the signatures for that
block size and the next: texts of somewhat different length still share one.
Signatures for the same block size are compared by edit distance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm import texts

PIECES = 64
WINDOW = 7
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Signatures without a common run of this length are taken as unrelated.
COMMON_RUN = 5
STRETCH = 1 << 20


def _levels(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of pieces and the largest power of two each is an end for; ends for size 1 only are left out if many."""
    ends, levels = [], []
    for at in range(0, len(data), STRETCH):
        before = min(at, WINDOW - 1)
        part = data[at - before : at + STRETCH].astype(np.uint32) + np.uint32(1)
        rolling = part.copy()
        for i in range(1, min(WINDOW, len(part))):
            rolling[i:] += part[:-i] * np.uint32(pow(31, i))
        rolling = (rolling * np.uint32(0x85EBCA6B)) ^ (rolling >> np.uint32(15))
        # The number of trailing ones is the largest k with rolling % 2**k == 2**k - 1.
        lowest_zero = ~rolling & (rolling + np.uint32(1))
        level = np.where(lowest_zero == 0, 32, np.bitwise_count(lowest_zero - np.uint32(1)))[before:]
        ends.append(np.arange(at, at + len(level)) + 1)
        levels.append(level.astype(np.uint8))
    return np.concatenate(ends), np.concatenate(levels)


def fingerprint(text: str) -> str:
    """``k:signature:signature`` for block sizes 2**k and 2**(k+1); ``0::`` for an empty text."""
    raw = text.encode()
    if not raw:
        return "0::"
    ends, levels = _levels(np.frombuffer(raw, np.uint8))
    at_least = np.cumsum(np.bincount(levels, minlength=33)[::-1])[::-1]
    k = int(np.argmax(at_least < PIECES)) if (at_least < PIECES).any() else 32
    signatures = []
    for level in (k, k + 1):
        cuts = [0, *ends[levels >= level].tolist()]
        if cuts[-1] < len(raw):
            cuts.append(len(raw))
        signatures.append(bytes(LETTERS[zlib.crc32(raw[a:b]) & 63] for a, b in zip(cuts, cuts[1:])).decode())
    return f"{k}:{signatures[0]}:{signatures[1]}"


def edit_likeness(a: str, b: str) -> float:
    """1 less the share of characters to delete and insert; 0 without a common run of ``COMMON_RUN``."""
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(
        b[i : i + run] for i in range(len(b) - run + 1)
    ):
        return 0.0
    # Longest common subsequence, one bit per character of a.
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for letter in b:
        taken = free & places.get(letter, 0)
        free = (free + taken | free - taken) & full
    return 2 * (len(a) - free.bit_count()) / (len(a) + len(b))


def likeness(a: str | None, b: str | None) -> float:
    """Likeness of two fingerprints from 0 to 1: the best over the block sizes they share, 0 if they share none."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    (k, *mine), (m, *other) = a.split(":"), b.split(":")
    shared = set(range(int(k), int(k) + 2)) & set(range(int(m), int(m) + 2))
    return max((edit_likeness(mine[s - int(k)], other[s - int(m)]) for s in shared), default=0.0)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text column to a new name.

    A null text reads as empty. All other columns are kept as they are.
    Repeated rows are fingerprinted each; an empty table gives an empty
    result.
    """
    texts.small_batches(docs.sparkSession)
    others = [docs[c] for c in docs.columns if c not in {*columns, *columns.values()}]
    rows = docs.select(F.struct(*others).alias("row"), *(docs[c].cast("string") for c in columns))
    kind = rows.schema["row"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pa.array([fingerprint(t.as_py() or "") for t in batch.column(i)], pa.string())
                for i in range(1, batch.num_columns)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["row", *columns.values()])

    schema = ", ".join([f"row {kind}", *(f"`{name}` string" for name in columns.values())])
    return rows.mapInArrow(apply, schema).select("row.*", *columns.values())


def likenesses(pairs: Sequence[tuple[str, str]]) -> list[Column]:
    """Likeness of two fingerprint columns, for each pair of column names."""

    @F.udf("double", useArrow=True)
    def compare(a: str, b: str) -> float:
        return likeness(a, b)

    return [compare(a, b) for a, b in pairs]
