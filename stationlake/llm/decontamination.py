"""Finding benchmark items in documents, paraphrased ones included.

Texts become passages: overlapping runs of words, weighted by TF-IDF with word
frequencies from all documents. A randomised singular value decomposition of
all documents and the benchmark gives a latent space of 128 dimensions, in
which words that keep the same company lie close together. Passages and items are compared there, so an item is also found where
some of its words were exchanged. Those with a high cosine are candidates. A
candidate counts if the longest common subsequence of words covers enough of
the item, and if the item's answer, where it has one, is there as well.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import texts
from stationlake.session import materialize

BUCKETS = 1 << 15
# Buckets whose sums travel together.
BLOCK = 1 << 9
# Dimensions of the latent space, and random directions beyond them from which it is found.
DIMENSIONS = 128
SPARE = 16
# Words keep company within parts of this many words. Rows of the matrix that is multiplied at once, and parts in each.
PART = 480
ROWS = 128
PARTS_PER_ROW = 16
# Documents in which a word must occur to have a place in the latent space; the items' words all have one.
COMPANY = 5
PASSAGE = 48
STRIDE = PASSAGE // 2
# Half passages of one text that are searched at once, at most 35 MB for each step.
HALVES_AT_ONCE = 256
# Words of a long item that are looked for at once.
WORDS_AT_ONCE = 1 << 12
MIN_COSINE = 0.3
MIN_COMMON = 0.6
# Shorter items are sought word for word.
MIN_WORDS = 8
# Longest item that is sought as one passage.
WHOLE_WORDS = 2 * PASSAGE
# Passages of items searched for in one pass over the documents, about 70 MB with their space, and characters that count as one.
PASSAGES_PER_PASS = 1 << 15
PASSAGE_CHARS = 6 * PASSAGE
SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(SPACES).split()


def item_passages(item: list[bytes]) -> list[list[bytes]]:
    """The passages by which an item is sought: itself, or its parts where it is long."""
    if len(item) <= WHOLE_WORDS:
        return [item]
    return [item[i : i + PASSAGE] for i in range(0, len(item), PASSAGE)]


def buckets(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, found), np.int64, len(found)) & (BUCKETS - 1)


def random_signs() -> np.ndarray:
    """A row of random signs for each bucket, the same in every task."""
    rng, signs = np.random.default_rng(1), np.empty((BUCKETS, DIMENSIONS + SPARE), np.float32)
    for i in range(0, BUCKETS, BLOCK):
        signs[i : i + BLOCK] = rng.choice(np.array([-1, 1], np.float32), signs[i : i + BLOCK].shape)
    return signs


def keep_company(parts: Iterable[np.ndarray]) -> np.ndarray:
    """For each bucket, the signs of all that share a part of a text with it, summed; ``parts`` are their buckets.

    This is the parts' matrix of occurrence, transposed, times itself, times
    the signs. Where there are many parts, several make up one row of the
    matrix, each with a random sign, so that on the whole they cancel out.
    Products are added block by block, so beside signs and sums there is only
    the matrix itself, of 17 MB.
    """
    signs = random_signs()
    company = np.zeros_like(signs)
    flips = np.random.default_rng(2).choice(np.array([-1, 1], np.float32), ROWS * PARTS_PER_ROW)
    parts, matrix = iter(parts), np.empty((ROWS, BUCKETS), np.float32)
    while some := list(islice(parts, len(flips))):
        occurs = matrix[: len(some)]
        occurs.fill(0)
        for i, part in enumerate(some):
            # A bucket that repeats is added once.
            occurs[i % ROWS, part] += flips[i]
        seen = occurs @ signs
        for i in range(0, BUCKETS, BLOCK):
            company[i : i + BLOCK] += occurs[:, i : i + BLOCK].T @ seen
    return company


@dataclass
class Usage:
    """How words are used in all documents: for each bucket how many documents have it, and what company it keeps."""

    total: int
    used: np.ndarray
    company: np.ndarray

    @property
    def weight(self) -> np.ndarray:
        return (np.log((1 + self.total) / (1 + self.used)) + 0.01).astype(np.float32)


def word_usage(docs: DataFrame) -> Usage:
    """Count words and their company over every document, in one pass.

    Each task returns a matrix of 19 MB, so there is one task per core.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, n = np.zeros(BUCKETS, np.int64), 0

        def parts() -> Iterator[np.ndarray]:
            nonlocal n
            for _, values in texts.text_runs(batches):
                for value in values:
                    found = buckets(words(value))
                    # Once for each text, however often a bucket repeats.
                    used[found] += 1
                    yield from (found[i : i + PART] for i in range(0, len(found), PART))
                n += len(values)

        company = keep_company(parts())
        for i in range(0, BUCKETS if n else 0, BLOCK):
            sums = used[i : i + BLOCK].tobytes(), company[i : i + BLOCK].tobytes()
            yield pa.RecordBatch.from_pydict({"block": [i], "n": [n], "used": [sums[0]], "company": [sums[1]]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                one = [row["n"], np.frombuffer(row["used"], np.int64), np.frombuffer(row["company"], np.float32).astype(float)]
                sums[row["block"]] = [a + b for a, b in zip(sums[row["block"]], one)] if row["block"] in sums else one
        for block, (n, used, company) in sums.items():
            row = {"block": [block], "n": [n], "used": [used.tobytes()], "company": [company.astype(np.float32).tobytes()]}
            yield pa.RecordBatch.from_pydict(row)

    kind = "block long, n long, used binary, company binary"
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    usage = Usage(0, np.zeros(BUCKETS, np.int64), np.zeros((BUCKETS, DIMENSIONS + SPARE), np.float32))
    for row in docs.select("text").coalesce(tasks).mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect():
        here = slice(row["block"], row["block"] + BLOCK)
        usage.total = row["n"]
        usage.used[here] = np.frombuffer(row["used"], np.int64)
        usage.company[here] = np.frombuffer(row["company"], np.float32).reshape(BLOCK, -1)
    return usage


@dataclass
class Terms:
    """The word buckets of the latent space, numbered from 0, and the weight of every bucket."""

    weight: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, passages: list[list[bytes]], weight: np.ndarray, more: np.ndarray = np.empty(0, np.int64)) -> Terms:
        """The buckets of all words in these passages, and ``more``."""
        used = np.unique(np.concatenate([more, *(buckets(p) for p in passages)]))
        row = np.full(BUCKETS, -1, np.int32)
        row[used] = np.arange(len(used))
        return cls(weight, row)

    def __len__(self) -> int:
        return int(self.row.max()) + 1

    def vector(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """TF-IDF weights of a text's terms, as a unit vector, and their rows."""
        used, times = np.unique(buckets(found), return_counts=True)
        used, times = used[self.row[used] >= 0], times[self.row[used] >= 0]
        weights = times * self.weight[used]
        return (weights / (np.linalg.norm(weights) or 1.0)).astype(np.float32), self.row[used]


def latent_basis(usage: Usage, passages: list[list[bytes]], terms: Terms, dimensions: int) -> np.ndarray:
    """Leading singular vectors of the TF-IDF matrix of all documents and these passages, a row per term.

    The company that words keep is that matrix' square, seen from random
    directions, which is enough to approximate its leading vectors (Nystroem).
    """
    company = usage.company + keep_company(map(buckets, passages))
    placed = terms.row >= 0
    core = (random_signs().T @ company).astype(float)
    sizes, turn = np.linalg.eigh((core + core.T) / 2)
    kept = sizes > sizes[-1] * 1e-6
    seen = company[placed] @ (turn[:, kept] / np.sqrt(sizes[kept])).astype(np.float32)
    left = np.linalg.svd(seen * terms.weight[placed][:, None], full_matrices=False)[0]
    return np.ascontiguousarray(left[:, :dimensions], np.float32)


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        if taken := free & places.get(word, 0):
            free = (free + taken | free - taken) & full
    return len(a) - free.bit_count()


def in_windows(marks: np.ndarray, width: int) -> np.ndarray:
    """For each row, whether any of ``width`` neighbouring columns is marked, wherever these start."""
    size = 1
    while size < width:
        step = min(size, width - size)
        marks = marks[:, :-step] | marks[:, step:]
        size += step
    return marks


@dataclass
class Search:
    """What a worker needs to find a set of items: their words and answers, and their passages in the latent space.

    ``basis`` places each word there, times its weight; its last row is zero.
    """

    ids: list
    items: list[list[bytes]]
    answers: list[list[bytes]]
    short: dict[bytes, list[int]]
    owners: list[int]
    vectors: np.ndarray
    terms: Terms
    basis: np.ndarray

    def __post_init__(self):
        # The buckets of all items' words, where each item's start, and how many of them a match needs.
        self.sizes = sizes = np.array([len(i) for i in self.items], np.int64)
        self.wanted = np.concatenate([np.empty(0, np.int64), *(buckets(i) for i in self.items)])
        self.starts = np.cumsum(sizes) - sizes
        self.least = MIN_COMMON * sizes
        self.numbers = np.array(self.owners, np.int64)
        # The items' buckets, numbered from 0; all others share the last number.
        kinds = np.unique(self.wanted)
        self.kinds, self.kind = len(kinds), np.full(BUCKETS, len(kinds), np.int64)
        self.kind[kinds] = np.arange(len(kinds))

    def candidates(self, found: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """``(first word, item, cosine)`` of passages near an item."""
        if not self.owners or not found:
            return
        used = buckets(found)
        # An item can only be there if enough of its words are, which is soon told for all items at once.
        there = np.zeros(BUCKETS, bool)
        there[used] = True
        possible = np.add.reduceat(there[self.wanted], self.starts) >= self.least
        close = np.flatnonzero(possible[self.numbers])
        if not len(close):
            return
        some, column = np.unique(self.numbers[close], return_inverse=True)
        halves = -(-len(found) // STRIDE)
        # Words without a place in the latent space have the last row, zeros.
        rows = np.full((halves + 1, STRIDE), -1, np.int32)
        rows.reshape(-1)[: len(found)] = self.terms.row[used]
        for first in range(0, halves, HALVES_AT_ONCE):
            held = self.hold_enough(used, first, min(halves, first + HALVES_AT_ONCE), some)
            places = np.flatnonzero(held.any(axis=1))
            if not len(places):
                continue
            # Sums over half passages; two neighbours make a passage.
            half = places + first
            latent = self.basis[rows[half]].sum(axis=1) + self.basis[rows[half + 1]].sum(axis=1)
            near = latent @ self.vectors[:, close] / np.maximum(np.linalg.norm(latent, axis=1), 1e-9)[:, None]
            at, passage = np.nonzero((near >= MIN_COSINE) & held[places][:, column])
            cosines, items = near[at, passage], self.numbers[close[passage]]
            for pair in zip((half[at] * STRIDE).tolist(), items.tolist(), cosines.tolist()):
                yield pair[0], pair[1], min(1.0, pair[2])

    def hold_enough(self, used: np.ndarray, first: int, last: int, items: np.ndarray) -> np.ndarray:
        """Around which half passages, from ``first`` up to ``last``, there are enough of an item's words, in any order.

        The result has a row per half passage and a column per item.
        """
        # Half passages that count on either side; beyond the text there is nothing.
        reach = np.minimum(-(-self.sizes[items] // STRIDE), -(-len(used) // STRIDE)).tolist()
        most = max(reach)
        start = max(0, first - most)
        around = self.kind[used[start * STRIDE : (last + 1 + most) * STRIDE]]
        # Which words occur in which half passage, from the first one in reach.
        seen = np.zeros((self.kinds + 1, last - first + 1 + 2 * most), bool)
        seen[around, np.arange(len(around)) // STRIDE + start - first + most] = True
        held = np.empty((last - first, len(items)), bool)
        for i, item in enumerate(items.tolist()):
            words_of = self.kind[self.wanted[self.starts[item] : self.starts[item] + self.sizes[item]]]
            columns = seen[:, most - reach[i] : last - first + 1 + most + reach[i]]
            n = sum(
                in_windows(columns[words_of[j : j + WORDS_AT_ONCE]], 2 + 2 * reach[i]).sum(axis=0)
                for j in range(0, len(words_of), WORDS_AT_ONCE)
            )
            held[:, i] = n >= self.least[item]
        return held

    def verbatim(self, found: list[bytes]) -> Iterator[int]:
        """The short items that a text holds word for word."""
        for first in self.short.keys() & set(found) if self.short else ():
            places = [i for i, word in enumerate(found) if word == first]
            for item in self.short[first]:
                wanted, answer = self.items[item], self.answers[item]
                for at in places:
                    around = found[max(0, at - PASSAGE) : at + PASSAGE] if answer else []
                    if found[at : at + len(wanted)] == wanted and common_words(answer, around) >= MIN_COMMON * len(answer):
                        yield item
                        break

    def matches(self, text: str) -> list[dict]:
        """The items found in a text, each with its best cosine and the share of its words in common."""
        found, checked = words(text), {}
        best = dict.fromkeys(self.verbatim(found), (1.0, 1.0))
        for first, item, cosine in self.candidates(found) if found else ():
            wanted = self.items[item]
            # The words around one passage of a long item hold all of it, so its other passages need no check.
            if item in checked and abs(first - checked[item]) < len(wanted) // 4:
                if item in best:
                    best[item] = (max(cosine, best[item][0]), best[item][1])
                continue
            checked[item] = first
            around = found[max(0, first - len(wanted)) : first + PASSAGE + len(wanted)]
            # Words that are there at all bound those in common order.
            there = set(around)
            if sum(w in there for w in wanted) < MIN_COMMON * len(wanted):
                continue
            share = common_words(wanted, around) / len(wanted)
            answer = self.answers[item]
            if share >= MIN_COMMON and common_words(answer, around) >= MIN_COMMON * len(answer):
                before = best.get(item, (0.0, 0.0))
                best[item] = (max(cosine, before[0]), max(share, before[1]))
        return [{"item_id": self.ids[i], "cosine": c, "common": s} for i, (c, s) in sorted(best.items())]


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Every document row with ``matches``: the benchmark items found in it, an empty list for a clean one.

    Each match has the ``item_id``, the best ``cosine`` and the ``common``
    share of the item's words found in order. An item with an answer in
    ``answer_col`` matches only where the answer is found too. Items of fewer
    than ``MIN_WORDS`` words match only word for word, as any looser match would
    be chance; items without words match nothing, and repeated items match each. Null and empty documents are clean. Repeated rows are searched
    each; an empty table gives an empty result. Long items are sought by their
    passages and then compared whole. Other columns are kept as they
    are; one already named ``matches`` is replaced.

    ``dimensions`` is the size of the latent space, 128 at most. Items are searched in passes
    of about ``PASSAGES_PER_PASS``, each written before the next one starts, so
    what a worker holds does not grow with the benchmark.
    """
    texts.small_batches(docs.sparkSession)
    plain = docs.select(docs[text_col].cast("string").alias("text"))
    usage = word_usage(plain)
    answer = benchmark[answer_col].cast("string") if answer_col else F.lit(None).cast("string")
    items = benchmark.select(
        benchmark[item_col].alias("id"), benchmark[item_text_col].cast("string").alias("text"), answer.alias("answer")
    )
    n_passages = items.agg(F.sum(F.ceil(F.length("text") / PASSAGE_CHARS))).first()[0] or 0
    passes = 1 + n_passages // PASSAGES_PER_PASS
    item_kind = items.schema["id"].dataType.simpleString()
    others = F.struct(*(docs[c] for c in docs.columns if c != "matches"))
    kind = f"array<struct<item_id:{item_kind},cosine:double,common:double>>"
    rows = docs.select(
        others.alias("row"), docs[text_col].cast("string").alias("text"), F.array().cast(kind).alias("matches")
    )
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, matches {kind}"
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i)
        rows = (materialize(rows, "searched") if i else rows).mapInArrow(_search(part, usage, dimensions), schema)
    return rows.select("row.*", "matches")


def _search(items: DataFrame, usage: Usage, dimensions: int):
    """A function that adds these items' matches to Arrow batches of ``(row, text, matches)``."""
    known = [(r["id"], words(r["text"]), words(r["answer"])) for r in items.collect()]
    known = [row for row in known if row[1]]
    ids, wanted, answers = (list(c) for c in zip(*known)) if known else ([], [], [])
    short: dict[bytes, list[int]] = {}
    for i, item in enumerate(wanted):
        if len(item) < MIN_WORDS:
            short.setdefault(item[0], []).append(i)
    sought = [(i, p) for i, item in enumerate(wanted) if len(item) >= MIN_WORDS for p in item_passages(item)]
    owners, passages = ([i for i, _ in sought], [p for _, p in sought])
    weight = usage.weight
    terms = Terms.of(passages, weight, np.flatnonzero(usage.used >= COMPANY))
    basis, vectors = np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32)
    if passages:
        basis = latent_basis(usage, passages, terms, dimensions)
        vectors = np.array([weights @ basis[rows] for weights, rows in map(terms.vector, passages)], np.float32)
        vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]).T
        basis = np.pad(basis * weight[terms.row >= 0][:, None], ((0, 1), (0, 0)))
    index = Search(ids, wanted, answers, short, owners, vectors, terms, basis)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.text_runs(batches):
            before = part.column("matches")
            found = [b + index.matches(v) for b, v in zip(before.to_pylist(), values)]
            yield part.set_column(2, "matches", pa.array(found, before.type))

    return search


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how closely they agree."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
