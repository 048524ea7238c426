"""Finding and collapsing text that goes round in circles.

A run is a stretch of words that repeats with some period, at least three
times over and at least ``MIN_WORDS`` long. Runs are found on a harmonic grid:
for every period ``p`` only the words at multiples of ``p`` are compared with
the word ``p`` further on, which makes about ``n log n`` pairs for ``n`` words.
Every run holds such a pair, and how far both places agree, forwards and
backwards, gives the run's ends.

How far two places agree (their longest common extension) is answered from a
difference cover: residues modulo ``PERIOD``, chosen so that any two places
are in the cover together within ``PERIOD`` words. Only suffixes that start in
the cover are sorted. A query compares the few words up to the first common
step and then takes the least common length between two sorted suffixes from a
sparse table. Most pairs differ within the first few words, so most texts need
no sorting at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 24
MIN_TURNS = 3
# Every difference modulo 21 occurs between two of these residues.
PERIOD = 21
COVER = (0, 1, 6, 8, 18)
# From its first grid point on, a run agrees with itself one period later for at least this many words.
FEW = 9
# Texts of up to this many words share one grid; longer ones get theirs in parts of about PAIRS pairs.
SHARED_WORDS = 4096
PAIRS = 1 << 20


def _steps_to_cover() -> np.ndarray:
    """For the residues of two places: the least number of steps after which both are in the cover."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    both = [[np.flatnonzero(inside[i : i + PERIOD] & inside[j : j + PERIOD])[0] for j in range(PERIOD)] for i in range(PERIOD)]
    return np.array(both, np.int64)


STEPS = _steps_to_cover()


class Extensions:
    """Longest common extensions of places in a sequence of numbers from 0 on."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        # Numbers past the end differ from all words and each other, so no extension goes on there.
        self.words = np.concatenate([words, -1 - np.arange(2 * PERIOD)]).astype(np.int32)
        self.table: list[np.ndarray] = []

    def _sort_cover(self) -> None:
        """Sort the suffixes in the cover and tabulate the common lengths of neighbours."""
        places = np.flatnonzero(np.isin(np.arange(self.n) % PERIOD, COVER))
        index = np.full(self.n + PERIOD, -1)
        index[places] = np.arange(len(places))
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, PERIOD)[places])
        # Blocks are ordered by their bytes: any order will do, as long as it is the same everywhere.
        rank = np.unique(blocks.view(f"V{4 * PERIOD}").ravel(), return_inverse=True)[1].ravel()
        # The last entry stands for the end of the text, before everything else.
        ranks = [np.append(rank, -1)]
        after = [np.append(index[places + PERIOD], -1)]
        while ranks[-1].max() < len(places) - 1:
            pair = (ranks[-1] + 1) * (len(places) + 1) + ranks[-1][after[-1]] + 1
            ranks.append(np.append(np.unique(pair[:-1], return_inverse=True)[1].ravel(), -1))
            after.append(after[-1][after[-1]])
        order = np.argsort(ranks[-1][:-1])
        self.rank = np.full(self.n, -1)
        self.rank[places] = ranks[-1][:-1]
        # Neighbours agree on the longest blocks with equal ranks, and then on fewer than PERIOD words.
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][a] == ranks[level][b]
            common += np.where(same, PERIOD << level, 0)
            a, b = np.where(same, after[level][a], a), np.where(same, after[level][b], b)
        x, y = places[order[:-1]] + common, places[order[1:]] + common
        equal = np.ones(len(common), bool)
        for k in range(PERIOD):
            equal &= self.words[x + k] == self.words[y + k]
            common += equal
        self.table = [common]
        while 2 << (len(self.table) - 1) <= len(common):
            width = 1 << (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-width], self.table[-1][width:]))

    def agree(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from places ``i`` and ``j`` on, which must differ."""
        steps = STEPS[i % PERIOD, j % PERIOD]
        found = np.zeros(len(i), np.int64)
        equal = np.ones(len(i), bool)
        for k in range(int(steps.max(initial=0))):
            equal &= (k < steps) & (self.words[i + k] == self.words[j + k])
            found += equal
        synced = np.flatnonzero((found == steps) & (np.maximum(i, j) + steps < self.n))
        if len(synced):
            if not self.table:
                self._sort_cover()
            x, y = self.rank[i[synced] + steps[synced]], self.rank[j[synced] + steps[synced]]
            low, high = np.minimum(x, y), np.maximum(x, y)
            levels = np.frexp((high - low).astype(float))[1] - 1
            for level in np.unique(levels):
                at = levels == level
                row = self.table[level]
                found[synced[at]] += np.minimum(row[low[at]], row[high[at] - (1 << int(level))])
        return found


def _grid(n: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)`` for periods ``first`` to ``last``: multiples of the period with two more periods after them."""
    periods = np.arange(first, last + 1)
    counts = (n - 1) // periods - 1
    period = np.repeat(periods, counts)
    nth = np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)
    return nth * period, period


@lru_cache(maxsize=1)
def _shared_grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grid of the longest text that shares it, sorted so that a shorter text's is its beginning."""
    place, period = _grid(SHARED_WORDS, 1, SHARED_WORDS // MIN_TURNS)
    reach = place + 2 * period
    order = np.argsort(reach, kind="stable")
    return place[order], period[order], reach[order]


def _grids(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if n <= SHARED_WORDS:
        place, period, reach = _shared_grid()
        end = np.searchsorted(reach, n)
        yield place[:end], period[:end]
        return
    first = 1
    while first <= n // MIN_TURNS:
        # Periods from p to p * r have about n * log(r) grid points.
        last = min(n // MIN_TURNS, max(first, int(first * np.exp(min(20.0, PAIRS / n)))))
        yield _grid(n, first, last)
        first = last + 1


def find_runs(words: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of all runs in a sequence of numbers, by start and then period."""
    n = len(words)
    found = [np.empty((0, 3), np.int64)]
    if n < MIN_WORDS:
        return found[0]
    ahead = Extensions(words)
    behind: Extensions | None = None
    for place, period in _grids(n):
        near = np.flatnonzero(words[place] == words[place + period])
        for k in range(1, FEW):
            near = near[ahead.words[place[near] + k] == ahead.words[place[near] + period[near] + k]]
        if not len(near):
            continue
        place, period = place[near], period[near]
        behind = behind or Extensions(words[::-1])
        end = place + period + ahead.agree(place, place + period)
        start = place - behind.agree(n - place, n - place - period)
        long = end - start >= np.maximum(MIN_WORDS, MIN_TURNS * period)
        found.append(np.stack([start, end - start, period], axis=1)[long])
    runs = np.concatenate(found)
    # A run also shows at multiples of its period, between the same ends.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_text(text: str) -> tuple[np.ndarray, str]:
    """A text's runs, and its words without those that repeat a run's first turn, joined by single spaces."""
    words = WORD.findall(text)
    # Any number will do for a word, such as the last place it has.
    number = dict(zip(words, range(len(words))))
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return runs, " ".join(words)


def collapse_runs(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Every row with ``runs`` and ``collapsed`` in place of its text.

    ``runs`` lists ``(start, length, period)`` in words, by start and then
    period. ``collapsed`` has the words that remain when each run keeps only
    its first turn, joined by single spaces. A null or empty text has no runs
    and collapses to an empty one. Repeated rows are treated each, ids don't
    matter, and an empty table gives an empty result. Other columns are kept
    as they are; columns already named ``runs`` or ``collapsed`` are replaced.

    Every text is handled whole, in one task; memory grows with the longest
    text alone.
    """
    texts.small_batches(docs.sparkSession)
    others = [docs[c] for c in docs.columns if c not in (text_col, "runs", "collapsed")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), docs[text_col].cast("string").alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.text_runs(batches):
            found = [collapse_text(v) for v in values]
            ends = np.cumsum([0, *(len(r) for r, _ in found)]).astype(np.int32)
            columns = np.concatenate([r for r, _ in found]).T
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(ends), fields).cast(kind)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), runs, pa.array([t for _, t in found], pa.string())], ["row", "runs", "collapsed"]
            )

    schema = f"row {rows.schema['row'].dataType.simpleString()}, runs array<struct<start:bigint,length:bigint,period:bigint>>"
    return rows.mapInArrow(collapse, f"{schema}, collapsed string").select("row.*", "runs", "collapsed").drop("_")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with the most turns, and digests of all runs and of what remains."""

    def more_turns(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", F.aggregate("runs", none, more_turns))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
