"""Packing tokenized documents into training sequences, best-two-fit.

Documents are encoded once, and only longer ones are cut. The plan is made on
lengths, not on documents: a sequence holds at most ``capacity`` tokens, so
there are at most ``capacity`` different lengths, and the driver needs only
how many pieces have each. A sequence is filled greedily with the longest
pieces that fit. Then its smallest piece is traded for the two unpacked pieces
that fit the widened gap most tightly. The same mix of lengths is laid down as
often as the counts allow, so the number of steps does not grow with the data.
Spark then numbers the pieces of each length and gives each its planned place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import texts
from stationlake.operators import keys
from stationlake.session import materialize

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
# Words whose ids a worker remembers, about 250 MB of them; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000
PIECE, IDS = ["id", "piece", "start", "length", "ids_crc32"], ["ids"]
# How a special token starts, and marks that are tokens of their own after a letter or digit.
SPECIAL = "<|"
MARKS = ".,;:!?"


class WordIds:
    """Token ids of texts under a lower-casing vocabulary that treats white space only as a separator.

    Such a vocabulary encodes each word alone, so a word's ids, kept as
    little-endian bytes, serve every later occurrence. A new word is first
    looked up by its plain form: in lower case, and without the marks at its
    end, which have ids of their own.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    @staticmethod
    def plain(word: str) -> tuple[str, str]:
        """The plain form of a word and the marks after it; words beyond Western letters stay as they are.

        Marks are cut off only after a letter or digit, where the vocabulary
        starts a new token as well.
        """
        if not word or SPECIAL in word or max(word) > "\u00ff":
            return word, ""
        core = word.rstrip(MARKS)
        if core and core[-1].isalnum():
            return core.lower(), word[len(core) :]
        return word.lower(), ""

    def encode(self, values: list[str]) -> list[bytes]:
        split = [v.replace("\n", " ").split(" ") for v in values]
        new = set().union(*split).difference(self.known)
        if len(self.known) + 2 * len(new) > REMEMBERED_WORDS:
            self.known = {}
            new = set().union(*split)
        forms = {w: self.plain(w) for w in new}
        parts = list({part for form in forms.values() for part in form}.difference(self.known))
        for part, got in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            self.known[part] = np.array(got.ids, "<u4").tobytes()
        for word, (core, marks) in forms.items():
            self.known[word] = self.known[core] + self.known[marks]
        return [b"".join(map(self.known.__getitem__, ws)) for ws in split]


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One store of word ids for all tasks of a worker."""
    return WordIds(vocabulary)


def tokenized_pieces(
    docs: DataFrame,
    vocabulary: str,
    *,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str,
    text_col: str,
    with_ids: bool = False,
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each document's ids plus the end id, cut at ``capacity``.

    With ``with_ids`` the token ids themselves are in ``ids``.
    """
    texts.small_batches(docs.sparkSession)
    rows = texts.id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        for part, values in texts.text_runs(batches):
            out: list[tuple[int, int, int, int, int]] = []
            pieces: list[bytes] = []
            for row, ids in enumerate(words.encode(values)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    held = ids[at : at + 4 * capacity]
                    out.append((row, piece, at // 4, len(held) // 4, zlib.crc32(held)))
                    if with_ids:
                        pieces.append(held)
            row, piece, start, length, crc = zip(*out)
            columns = [
                part.column(0).take(pa.array(row)),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array(crc, pa.int64()),
            ]
            if with_ids:
                ends = np.cumsum([0, *length]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(pieces), "<i4"))))
            yield pa.RecordBatch.from_arrays(columns, PIECE + IDS[:with_ids])

    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids)


@dataclass(frozen=True)
class Slots:
    """Planned places, one entry per run of equal pieces.

    The pieces of ``length`` numbered from ``first_rank`` on go to the
    sequences numbered from ``first_sequence`` on, one each, at ``offset``.
    """

    length: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0)."""
        known = self.length.astype(np.int64) << 45 | self.first_rank
        at = np.searchsorted(known, length.astype(np.int64) << 45 | rank, side="right") - 1
        return self.first_sequence[at] + rank - self.first_rank[at], self.offset[at]


def mix(left: np.ndarray, capacity: int) -> list[int]:
    """Lengths for the next sequence, given how many pieces of each length are left."""

    def longest(room: int) -> int:
        """Longest piece left that fits, 0 if none."""
        fitting = np.flatnonzero(left[: room + 1])
        return int(fitting[-1]) if len(fitting) else 0

    held, room = [], capacity
    while length := longest(room):
        held.append(length)
        left[length] -= 1
        room -= length
    if room and len(held) > 1:
        smallest = held[-1]
        gap = room + smallest
        # For each length left, the longest partner that still fits beside it.
        some = left[: gap + 1] > 0
        below = np.maximum.accumulate(np.where(some, np.arange(gap + 1), 0))
        first = np.flatnonzero(some)
        second = below[gap - first]
        again = (second == first) & (left[first] < 2)
        second[again] = below[np.maximum(first[again] - 1, 0)]
        total = np.where(second > 0, first + second, 0)
        if len(total) and total.max() > smallest:
            best = int(total.argmax())
            held[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
            left[smallest] += 1
            for length in held[-2:]:
                left[length] -= 1
    for length in held:
        left[length] += 1
    return held


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> Slots:
    """Best-two-fit over the number of pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, np.int64)
    entries: list[tuple[int, int, int, int]] = []
    sequence = 0
    while left.any():
        held = mix(left, capacity)
        need = np.bincount(held, minlength=capacity + 1)
        wanted = np.flatnonzero(need)
        times = int((left[wanted] // need[wanted]).min())
        offset = 0
        for length in held:
            entries.append((length, int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        left[wanted] -= times * need[wanted]
        sequence += times
    columns = np.array(sorted(entries), np.int64).reshape(-1, 4).T
    return Slots(*columns)


def pack(
    docs: DataFrame,
    vocabulary: str,
    *,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document.

    With ``with_ids``, ``ids`` holds a piece's token ids: those of a sequence's
    pieces, by ``offset``, are the sequence to train on.

    A document is its token ids and ``end_id``; one longer than ``capacity``
    is cut into full pieces and a rest. A null or empty text is a document of
    one token. Repeated rows are packed each; an empty table gives an empty
    result; further columns are ignored. The order of pieces within one
    length is arbitrary.
    """
    cut = tokenized_pieces(
        docs, vocabulary, capacity=capacity, end_id=end_id, id_col=id_col, text_col=text_col, with_ids=with_ids
    ).withColumn("at", F.monotonically_increasing_id())
    pieces = materialize(cut, "pieces")
    slots = plan({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    numbered = keys.sequence(pieces, [], "at", out_col="rank", partition_cols=["length"])
    kind = numbered.schema["id"].dataType.simpleString()
    columns = PIECE + IDS[:with_ids]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
                sequence, offset = slots.place(length, rank - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)],
                    [*columns, "sequence_id", "offset"],
                )

    placed = numbered.select(*columns, "rank").mapInArrow(
        place,
        f"id {kind}, piece int, start long, length long, ids_crc32 long{', ids array<int>' * with_ids}"
        ", sequence_id long, offset long",
    )
    return placed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
