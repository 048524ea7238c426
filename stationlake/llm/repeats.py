"""Removing long passages that occur more than once, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts
somewhere else. Such strings are found with suffix sorting, built column by
column over many passages at once:

1. *Anchors.* In every ``length``-byte window the k-byte string with the
   smallest hash is its anchor. Equal windows have equal anchors at equal
   places, so only passages around anchors that recur need comparing.
2. *Columns.* Passages with the same anchor are lined up at it. Their
   symbols are inserted column by column, one of each passage per round. The
   order of all passages by what they have read so far (their positional
   Burrows-Wheeler transform) and the common length of neighbours in that
   order are updated with each column. Neighbours that agree on the last
   ``length`` columns are repeats. Columns lie in a temporary file that is
   read once, front to back.
3. *Removal.* Repeats found around all anchors are merged per document.

Windows whose anchor is in very many places, such as a line that a third of all
documents share, are anchored anew by a longer string, which takes in what is
around the line. So they meet only where more than the line is shared. A longer
anchor can still be in very many places, as in a common passage. It is then
dealt out in chunks. Each chunk is sorted as above, and the strings it saw are
matched between chunks by their hash. Common anchors are known from a sample of
documents. The sample only decides how rows meet, never what is found.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm import texts
from stationlake.session import materialize

LENGTH = 200
ANCHOR = 32
# Size of the anchors that take the place of common ones.
LONG_ANCHOR = 128
# Passages of one anchor sorted together at most, about 12 MB of them. Larger chunks leave less to match between them.
CHUNK = 1 << 15
# Passages of several anchors sorted together, about.
COLLECTION = 8192
# Share of documents sampled for common anchors, the part of a chunk from which one is common, and how many are listed.
SAMPLE = 0.01
COMMON = 1 / 8
MOST_COMMON = 10_000
# Bytes of a text hashed at a time.
STRETCH = 1 << 19
PLACE_BITS = 20
# Stands for bytes outside the document; it occurs in no UTF-8 text.
OUTSIDE = 0xFF


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbouring hashes, the place of the leftmost smallest one."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    # Hash first, then place: the smallest entry is the leftmost smallest hash.
    entry = (h & ~low) | np.arange(len(h), dtype=np.uint64)
    blocks = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(h)] = entry
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(h) - width + 1
    return (np.minimum(ahead[:n], behind[width - 1 : width - 1 + n]) & low).astype(np.int64)


class Anchors:
    """Finds the anchors of a text's windows; those in ``common`` are replaced by longer ones, whose hashes are odd."""

    def __init__(self, length: int, k: int, common: np.ndarray):
        self.length, self.sizes, self.common = length, (k, min(LONG_ANCHOR, length)), common
        random = np.random.default_rng(7)
        self.of_byte = random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        factor = 0x9E3779B97F4A7C15
        size = STRETCH + length
        self.up = np.cumprod(np.full(size, factor, np.uint64)).astype(np.uint64)
        self.down = np.cumprod(np.full(size, pow(factor, -1, 1 << 64), np.uint64)).astype(np.uint64)

    def hashes(self, total: np.ndarray, k: int) -> np.ndarray:
        """Hash of the k bytes from each position on, the same wherever they occur, from the running sums of a text."""
        h = (total[k:] - total[:-k]) * self.down[: len(total) - k]
        h ^= h >> np.uint64(31)
        return h * np.uint64(0xBF58476D1CE4E5B9)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all anchors; none in a text shorter than a window."""
        positions, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, max(0, len(data) - self.length + 1), STRETCH):
            part = data[at : at + STRETCH + self.length - 1]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.of_byte[part] * self.up[: len(part)])])
            windows = slice(None)
            for odd, k in enumerate(self.sizes):
                h = self.hashes(total, k)
                # The anchor of each window that has none yet; neighbouring windows mostly share one.
                place = _least(h, self.length - k + 1)[windows]
                h = ((h & ~np.uint64(1)) | np.uint64(odd)).view(np.int64)
                once = place[np.flatnonzero(np.diff(place, prepend=-1))]
                replaced = np.isin(h[once], self.common) if not odd and len(self.common) else np.zeros(len(once), bool)
                positions.append(once[~replaced] + at)
                found.append(h[once[~replaced]])
                if not replaced.any():
                    break
                windows = np.isin(place, once[replaced])
        position, anchor = np.concatenate(positions), np.concatenate(found)
        if len(data) > STRETCH:
            # Stretches share the anchors at their edges.
            index = np.unique(np.stack([position, anchor]), axis=1, return_index=True)[1]
            position, anchor = position[index], anchor[index]
        return position, anchor


def column_repeats(passages: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort lined-up passages column by column: ``(last column, order, same)`` from the first full window on.

    ``order`` lists the passages by the columns read so far, latest first;
    ``same[i]`` tells whether passages ``order[i - 1]`` and ``order[i]`` agree
    on the last ``length`` columns.
    """
    n, columns = passages.shape
    order = np.arange(n)
    common = np.zeros(n + 1, np.int32)
    with tempfile.TemporaryFile() as file:
        np.ascontiguousarray(passages.T).tofile(file)
        file.seek(0)
        for column in range(columns):
            symbols = np.fromfile(file, np.uint8, n)[order]
            place = np.argsort(symbols, kind="stable")
            order, symbols = order[place], symbols[place]
            # Between two passages that follow each other under one symbol, the least common length counts.
            spans = np.empty(2 * n - 2, np.int64)
            spans[::2], spans[1::2] = place[:-1] + 1, place[1:] + 1
            least = np.minimum.reduceat(common, spans)[::2]
            common[1:n] = np.where(symbols[1:] == symbols[:-1], least + 1, 0)
            common[0] = common[n] = 0
            if column >= length - 1:
                yield column, order, common[:n] >= length


Batches = Iterator[pa.RecordBatch]


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], [*columns])


def _find_anchors(length: int, k: int, common: list[int], groups_of: dict[int, int]) -> Callable[[Batches], Batches]:
    """Every anchor of every text: ``(anchor, spread, id, print, at)``.

    Anchors in ``common`` are replaced by longer ones. ``groups_of`` maps those
    that are still very common to the number of groups their rows are spread
    over, numbered from 1; ``spread`` is 0 for all others.
    """
    replaced = np.array(sorted(common), np.int64)
    listed = np.array(sorted(groups_of), np.int64)
    groups = np.array([groups_of[a] for a in sorted(groups_of)], np.int64)

    def find(batches: Batches) -> Batches:
        finder = Anchors(length, k, replaced)
        for part, values in texts.text_runs(batches):
            found = [finder.find(np.frombuffer(v.encode(), np.uint8)) for v in values]
            row = pa.array(np.repeat(np.arange(len(found)), [len(p) for p, _ in found]))
            anchor = np.concatenate([h for _, h in found])
            at = np.concatenate([p for p, _ in found])
            # Where a row goes depends on its text alone, so a task that runs again sends it to the same place.
            spread = np.zeros(len(anchor), np.int64)
            if len(hot := np.flatnonzero(np.isin(anchor, listed))):
                place = part.column("print").take(row).to_numpy()[hot] + at[hot]
                spread[hot] = 1 + place % groups[np.searchsorted(listed, anchor[hot])]
            yield _batch(
                anchor=anchor,
                spread=spread,
                id=part.column("id").take(row),
                print=part.column("print").take(row),
                at=at,
            )

    return find


def _keep_recurring(chunk: int) -> Callable[[Batches], Batches]:
    """Of rows sorted by anchor and spread, those whose anchor occurs again; occurrence n goes to chunk ``n // chunk``.

    Rows stream through, so an anchor may have any number of them.
    """

    def chunked(rows: pa.RecordBatch, nth: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
        columns = dict(zip(rows.schema.names, rows.columns))
        spread = columns.pop("spread").to_numpy()
        return _batch(**columns, chunk=nth // chunk + (spread << 32)).filter(pa.array(again | (spread > 0)))

    def keep(batches: Batches) -> Batches:
        held, seen = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            anchor = rows.column("anchor").to_numpy()
            spread = rows.column("spread").to_numpy()
            new = (np.diff(anchor, prepend=anchor[0]) != 0) | (np.diff(spread, prepend=spread[0]) != 0)
            start = np.maximum.accumulate(np.where(new, np.arange(len(anchor)), 0))
            nth = np.arange(len(anchor)) - start + np.where(start == 0, seen, 0)
            again = (nth[:-1] > 0) | ~new[1:]
            # The last row waits for the next batch, which may repeat its anchor.
            yield chunked(rows.slice(0, len(anchor) - 1), nth[:-1], again)
            held, seen = [rows.slice(len(anchor) - 1)], int(nth[-1])
        for rows in held:
            yield chunked(rows, np.array([seen]), np.array([seen > 0]))

    return keep


def _cut_passages(length: int, k: int) -> Callable[[Batches], Batches]:
    """The bytes around each recurring anchor that a ``length``-byte string with this anchor can reach."""
    columns = 2 * length - k
    before, after = np.full(length - k, OUTSIDE, np.uint8), np.full(length, OUTSIDE, np.uint8)

    def cut(batches: Batches) -> Batches:
        for part, values in texts.text_runs(batches, run_bytes=texts.RUN_BYTES // 2):
            places = part.column("places")
            counts = places.value_lengths().to_numpy()
            anchor, at, chunk = places.flatten().flatten()
            passages = []
            for value, own in zip(values, np.split(at.to_numpy(), np.cumsum(counts)[:-1])):
                padded = np.concatenate([before, np.frombuffer(value.encode(), np.uint8), after])
                passages.append(np.lib.stride_tricks.sliding_window_view(padded, columns)[own].ravel())
            ends = np.arange(len(at) + 1, dtype=np.int32) * columns
            data = [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(passages))]
            row = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield _batch(
                anchor=anchor,
                chunk=chunk,
                id=part.column("id").take(row),
                print=part.column("print").take(row),
                at=at,
                passage=pa.Array.from_buffers(pa.binary(), len(at), data),
            )

    return cut


def _collections(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows in batches of about ``size``, cut only where ``(anchor, chunk)`` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= size:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            new = np.diff(rows.column("anchor").to_numpy()) != 0
            new |= np.diff(rows.column("chunk").to_numpy()) != 0
            if new.any():
                cut = int(np.flatnonzero(new)[-1]) + 1
                yield rows.slice(0, cut)
                held = [rows.slice(cut)]
            else:
                held = [rows]
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _symbols(passages: pa.Array, columns: int) -> np.ndarray:
    """Binary values of equal size as a matrix of bytes."""
    _, ends, data = passages.buffers()
    first = np.frombuffer(ends, np.int32)[passages.offset]
    return np.frombuffer(data, np.uint8)[first : first + len(passages) * columns].reshape(-1, columns)


def _match_passages(length: int, k: int, chunk: int) -> Callable[[Batches], Batches]:
    """Byte ranges covered by repeats, as ``(id, print, start, end)``.

    Rows with a ``string`` are for anchors in several chunks: one for each
    different string a chunk holds, ``alone`` if it holds it once.
    """
    import xxhash

    columns = 2 * length - k

    def match(batches: Batches) -> Batches:
        for rows in _collections(batches, COLLECTION):
            data = _symbols(rows.column("passage"), columns)
            origin = rows.column("at").to_numpy() - (length - k)
            inside_from = np.argmax(data != OUTSIDE, axis=1)
            inside_to = columns - np.argmax(data[:, ::-1] != OUTSIDE, axis=1)
            first, last = np.full(len(data), columns), np.full(len(data), -1)
            _, group, count = np.unique(rows.column("anchor").to_numpy(), return_inverse=True, return_counts=True)
            divided = (rows.column("chunk").to_numpy() > 0) | (count[group] >= chunk)
            # Strings with a long anchor start where they can hold all of it; others are found from other anchors.
            reach = np.where(rows.column("anchor").to_numpy() & 1, min(LONG_ANCHOR, length) - k, 0)

            def spans(row, start, end, alone=None, string=None):
                take = pa.array(row)
                return _batch(
                    id=rows.column("id").take(take),
                    print=rows.column("print").take(take),
                    start=origin[row] + start,
                    end=origin[row] + end,
                    alone=pa.nulls(len(row), pa.bool_()) if alone is None else alone,
                    string=pa.nulls(len(row), pa.int64()) if string is None else string,
                )

            for column, order, same in column_repeats(data, length):
                start = column - length + 1
                repeated = same | np.append(same[1:], False)
                whole = (inside_from[order] <= start) & (inside_to[order] > column)
                found = order[repeated & whole]
                first[found] = np.minimum(first[found], start)
                last[found] = start
                if divided.any() and len(at := np.flatnonzero(~same & whole & divided[order] & (reach[order] <= start))):
                    strings = [xxhash.xxh3_64_intdigest(data[r, start : column + 1].tobytes()) for r in order[at]]
                    yield spans(order[at], start, start + length, ~repeated[at], np.array(strings, "<u8").view("<i8"))
            # Strings that cover a passage's repeats all reach its anchor, so they leave no gap between them.
            found = np.flatnonzero(last >= 0)
            yield spans(found, first[found], last[found] + length)

    return match


def repeated_spans(rows: DataFrame, *, length: int = LENGTH, k: int = ANCHOR, chunk: int = CHUNK) -> DataFrame:
    """``(id, print, start, end)``: byte ranges covered by repeated strings; they may overlap.

    ``rows`` holds ``(id, print, text)``, where ``print`` is a hash of the
    text that tells apart rows sharing an id.
    """
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"anchor long, spread long, id {kind}, print long, at long"

    def common(known: list[int], least: float) -> DataFrame:
        """The most common anchors of the sample, with the number of chunks that all their places would fill."""
        found = rows.sample(SAMPLE, seed=1).mapInArrow(_find_anchors(length, k, known, {}), schema).groupBy("anchor").count()
        chunks = F.ceil(F.col("count") / F.lit(SAMPLE * chunk)).cast("long").alias("chunks")
        often = found.where(F.col("count") > least * SAMPLE * chunk).orderBy(F.desc("count"), "anchor")
        return often.limit(MOST_COMMON).select("anchor", chunks)

    replaced = [r["anchor"] for r in common([], COMMON).collect()]
    groups = dict(map(tuple, common(replaced, 1).collect())) if replaced else {}
    places = (
        rows.mapInArrow(_find_anchors(length, k, replaced, groups), schema)
        .repartition("anchor", "spread")
        .sortWithinPartitions("anchor", "spread")
        .mapInArrow(_keep_recurring(chunk), f"anchor long, id {kind}, print long, at long, chunk long")
        .groupBy("id", "print")
        .agg(F.collect_set(F.struct("anchor", "at", "chunk")).alias("places"))
    )
    found = materialize(
        _join(rows, places, "inner")
        .mapInArrow(
            _cut_passages(length, k), f"anchor long, chunk long, id {kind}, print long, at long, passage binary"
        )
        .repartition("anchor", "chunk")
        .sortWithinPartitions("anchor", "chunk")
        .mapInArrow(
            _match_passages(length, k, chunk),
            f"id {kind}, print long, start long, end long, alone boolean, string long",
        ),
        "repeats",
    )
    # Equal rows share their places and spans, each listed once. One place can be seen from several anchors; a string recurs if it is found at two places, or twice in a chunk.
    across = Window.partitionBy("string")
    place = F.xxhash64("id", "print", "start")
    divided = (
        found.where("string is not null")
        .withColumn("recurs", (F.min(place).over(across) != F.max(place).over(across)) | ~F.min("alone").over(across))
        .where("alone and recurs")
    )
    columns = ["id", "print", "start", "end"]
    return found.where("string is null").select(columns).unionByName(divided.select(columns))


def _join(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on the text's hash and the id, null ids included."""
    same = (rows["print"] == found["print"]) & rows["id"].eqNullSafe(found["id"])
    return rows.join(found, same, how).select(*(rows[c] for c in rows.columns), *(found[c] for c in found.columns[2:]))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The range without characters that it covers only in part."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _remove(whole_characters: bool) -> Callable[[Batches], Batches]:
    def remove(batches: Batches) -> Batches:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part, values in texts.text_runs(batches):
            removed, kept = [], []
            for value, found in zip(values, part.column("found").to_pylist()):
                data = value.encode()
                spans = merge_spans([(f["start"], f["end"]) for f in found or ()])
                if whole_characters:
                    spans = [s for s in (_whole_characters(data, *s) for s in spans) if s[0] < s[1]]
                edges = [0, *(e for s in spans for e in s), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield _batch(row=part.column("row"), removed=pa.array(removed, kind), kept=pa.array(kept, pa.binary()))

    return remove


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = LENGTH,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row with ``removed`` (byte ranges) and ``kept`` (the remaining bytes) in place of its text.

    Every occurrence of a repeated string goes, the first one too; strings are
    judged on the input, and matches never cross documents. With
    ``whole_characters`` a character at the edge of a range stays unless all
    of it repeats, so ``kept`` is valid UTF-8.

    A null text reads as empty; texts shorter than ``length`` bytes lose
    nothing. A repeated row counts as another copy of its text. Ids may be
    null or repeat. Other columns are kept as they are; a column already named
    ``removed`` or ``kept`` is replaced. An empty table gives an empty result.
    """
    texts.small_batches(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text_col, "removed", "kept")]
    rows = docs.select(
        docs[id_col].alias("id"),
        F.xxhash64(docs[text_col]).alias("print"),
        docs[text_col].cast("string").alias("text"),
        F.struct(*(docs[c] for c in others)).alias("row"),
    )
    spans = repeated_spans(rows.select("id", "print", "text"), length=length)
    found = spans.groupBy("id", "print").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    kind = rows.schema["row"].dataType.simpleString()
    cut = (
        _join(rows, found, "left")
        .select("row", "text", "found")
        .mapInArrow(
            _remove(whole_characters), f"row {kind}, removed array<struct<start:bigint,end:bigint>>, kept binary"
        )
    )
    return cut.select("row.*", "removed", "kept")


def repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to repeated 200-byte strings, and a digest of what remains."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
