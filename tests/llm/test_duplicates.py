"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationlake.llm import components, repeats, simhash
from support import spark_rows


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 2), (2, 3), (2, 3)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    want = {i: 20 for i in range(20, 61)} | {i: 100 for i in range(100, 130)} | {2: 2, 3: 2}
    assert sorted(map(tuple, got)) == sorted(want.items())
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_fingerprint_by_hand():
    import xxhash

    text = "One  two\tTHREE\nfour five one two three"
    words = "one two three four five one two three".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 6)
    assert simhash.fingerprint(text) % (1 << 64) == want
    assert simhash.fingerprint("A b") % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5, 7])
def test_links_join_all_fingerprints_within_reach(spark, max_bits):
    rng = random.Random(max_bits)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    near = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9))) for s in seeds for _ in range(6)}
    values = np.array(sorted(near), np.uint64)
    frame = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "fp long, id long")
    got = components.connected_components(simhash.near_links(frame, max_bits), "a", "b").collect()
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= max_bits):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    sizes = Counter(label)
    assert dict(map(tuple, got)) == {i: x for i, x in enumerate(label) if sizes[x] > 1}


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(7, text), (3, text), (9, text + " more"), (4, None), (5, ""), (6, "lone words here now"), (6, "lone words here now"), (None, text)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert {(7, 3), (3, 3), (4, 4), (5, 4), (6, 6), (None, None)} <= got
    assert simhash.near_duplicates(docs).count() == len(rows)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def _texts() -> list[str | None]:
    rng = random.Random(2)
    make = lambda n: "".join(rng.choices("abcdefgh éü", k=n))
    line, long = make(230), make(900)
    shared = [make(rng.randrange(300)) + line + make(rng.randrange(300)) for _ in range(25)]
    twice = make(40) + long + make(30) + long
    return [*shared, twice, long[:500], make(150), make(5000), "ab " * 200, "ü" * 150, "", None, "x" * 199, "x" * 201]


def _covered(texts: list[str | None], length: int) -> list[tuple[int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append((len(gone), hashlib.sha256(bytes(b for i, b in enumerate(d) if i not in gone)).hexdigest()))
    return out


@pytest.mark.parametrize("chunk, sample", [(repeats.CHUNK, repeats.SAMPLE), (4, repeats.SAMPLE), (4, 0.99)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, chunk, sample):
    """Also with common anchors dealt out in small chunks, expected from a sample or not."""
    monkeypatch.setattr(repeats, "SAMPLE", sample)
    texts = _texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("print", F.xxhash64("text"))
    spans = repeats.repeated_spans(rows.select("id", "print", "text"), length=200, chunk=chunk).collect()
    for i, (n_gone, digest) in enumerate(_covered(texts, 200)):
        data = (texts[i] or "").encode()
        found = repeats.merge_spans([(s["start"], s["end"]) for s in spans if s["id"] == i])
        edges = [0, *(e for s in found for e in s), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        assert (sum(b - a for a, b in found), hashlib.sha256(kept).hexdigest()) == (n_gone, digest), i


@pytest.mark.parametrize("chunk, sample", [(repeats.CHUNK, repeats.SAMPLE), (40, 0.99)])
def test_a_common_line_in_different_surroundings(spark, monkeypatch, chunk, sample):
    """A line of 120 bytes is no repeat by itself, but one of 210 is; both are in all texts, here with equal rows."""
    monkeypatch.setattr(repeats, "SAMPLE", sample)
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    rng = random.Random(9)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line, passage = make(120), make(210)
    texts = [make(150) + line + make(150) + passage + make(150) for _ in range(120)]
    rows = [*enumerate(texts), *[(500, texts[0])] * 40]
    spans = []
    keep = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda rows, **k: spans.append(keep(rows, chunk=chunk, **k)) or spans[0])
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [n for n, _ in _covered([t for _, t in rows], 200)]
    found = {r["doc_id"]: sum(x["end"] - x["start"] for x in r["removed"]) for r in got}
    assert len(got) == len(rows) and [found[i] for i, _ in rows] == want
    # Equal rows are counted once each, and not once for each other.
    assert spans[0].where("id = 500").count() < 40 * 60


def test_removal_keeps_other_columns_and_whole_characters(spark):
    passage = "ü" * 150
    docs = spark.createDataFrame(
        [(1, f"é{passage}a", "left", 5), (2, f"è{passage}b", "right", 6), (None, None, None, None)],
        "doc_id long, text string, print string, kept int",
    )
    rows = spark_rows(
        repeats.remove_repeats(docs, whole_characters=True).select("doc_id", "print", F.col("kept").cast("string"))
    )
    assert sorted(rows, key=str) == [(1, "left", "éa"), (2, "right", "èb"), (None, None, "")]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(str(rng.random()) for _ in range(80)) for _ in range(4))
    rows = [(2, a), (1, a), (1, a), (None, a), (None, b), (None, b), (1, c), (7, d), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (1, c), (7, d)])
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
