"""Repeating runs, the trie of conversations and personal data, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from stationlake.llm import periodicity, personal_data, prefix_trie
from support import data_dir


def _runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All stretches with a smallest period that repeats three times or more, by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(24, 3 * p):
                found.setdefault((start, i + p), p)
            i += i == start or i + p < len(words)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("symbols, longest", [(1, 9), (2, 12), (3, 30), (40, 60)])
def test_runs_match_brute_force(symbols, longest):
    rng = random.Random(longest)
    for size in (0, 23, 24, 80, 300) * 20:
        words: list[int] = []
        while len(words) < size:
            turn = [rng.randrange(symbols) for _ in range(rng.randint(1, longest))]
            words += (turn * 7)[: rng.randint(1, 6 * len(turn))]
        got = periodicity.find_runs(np.array(words[:size], np.int64))
        assert list(map(tuple, got.tolist())) == _runs(words[:size])


def test_runs_of_a_text_longer_than_the_shared_grid():
    rng = random.Random(4)
    turn = [rng.randrange(50) for _ in range(700)]
    words = [rng.randrange(50) for _ in range(2000)] + turn * 4 + [7] * 30
    got = list(map(tuple, periodicity.find_runs(np.array(words)).tolist()))
    assert got == _runs(words) and any(r[2] == 700 for r in got)


def test_extensions_of_any_two_places():
    rng = random.Random(5)
    words = [rng.randrange(2) for _ in range(90)] * 3 + [3]
    i = np.array([rng.randrange(len(words)) for _ in range(400)])
    j = (i + [rng.randrange(1, len(words)) for _ in range(400)]) % len(words)
    for a, b, n in zip(i, j, periodicity.Extensions(np.array(words)).agree(i, j)):
        rest = [x == y for x, y in zip(words[a:], words[b:])]
        assert n == (rest.index(False) if False in rest else len(rest))


def test_collapsing_odd_rows(spark):
    circling = "start here " + "round and " * 20 + "end"
    rows = [(1, circling, "x"), (1, circling, "x"), (None, None, None), (2, "", "y"), (3, " a\n b ", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodicity.collapse_runs(docs).collect()]
    one = (1, [(2, 40, 2)], "start here round and end")
    assert sorted(got, key=str) == sorted([one, one, (None, [], ""), (2, [], ""), (3, [], "a b")], key=str)
    assert periodicity.collapse_runs(docs.limit(0)).count() == 0
    best = periodicity.run_digests(docs).where("doc_id = 1").first()
    assert (best["n_runs"], best["start"], best["length"], best["period"], best["exponent_milli"]) == (1, 2, 40, 2, 20000)


def _trie(said: dict[int, list[tuple[str, str]]]) -> dict:
    """Nodes by smallest member and depth, found by walking down from the root."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[tuple(said[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}

    def walk(node) -> tuple[int, int]:
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for below in children[node]:
            more = walk(below)
            leaves, saved = leaves + more[0], saved + more[1]
        ends = ",".join(str(c) for c in members[node] if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out[min(members[node]), len(node)] = (parent, len(members[node]), len(children[node]), leaves, saved, digest)
        return leaves, saved

    if members:
        walk(())
    return out


@pytest.mark.parametrize("block", [prefix_trie.BLOCK, 8])
def test_trie_matches_a_walk_from_the_root(spark, monkeypatch, block):
    """Also with siblings and the tour spread over many small blocks. The chat turns are made up for the test."""
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 4)
    rng = random.Random(6)
    lines = [("user", "hi"), ("user", "hi there you"), ("assistant", "hi"), ("", ""), ("assistant", "one two")]
    said = {c: [rng.choice(lines[:3])] + rng.choices(lines, k=rng.randrange(4)) for c in range(3, 90)}
    said |= {c: said[5] for c in range(90, 110)} | {200: [], 201: []}
    rows = [(c, t or None, r or None, x or None) for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = prefix_trie.build_trie(turns.repartition(5), ids).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:8] for r in got} == _trie(said)
    assert sorted(x for r in got for x in (r["tour_enter"], r["tour_exit"])) == list(range(2 * len(got)))


def test_trie_without_conversations_and_with_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0
    assert sorted((r["depth"], r["n_leaves"]) for r in prefix_trie.build_trie(turns).collect()) == [(0, 1), (1, 1), (2, 1)]


PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _plain_rules(text: str) -> list[tuple[int, int, int]]:
    def right(kind: int, found: str) -> bool:
        digits = [int(d) for d in found if d in "0123456789"]
        if kind == 1:
            return all(int(p) <= 255 for p in found.split("."))
        if kind == 2:
            total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    spans = [(m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if right(k, m.group())]
    return sorted(spans)


@pytest.mark.parametrize("letters", ["ab.@-+_ 1", "0123456789 -.+()", "12.", "0 1-2", "é@a.b٣1"])
def test_rules_match_plain_patterns(letters):
    rng = random.Random(letters)
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(90)))
        assert personal_data.rule_spans(text) == _plain_rules(text), text


def test_rules_are_linear_on_long_texts():
    for part in ("1", "a", "1.", "a@", "+1 ", "1 "):
        personal_data.rule_spans(part * 300_000)


def test_other_mentions_of_a_known_number_are_found(spark):
    """Numbers and addresses are made up for the test."""
    rng = random.Random(7)
    number = lambda: f"{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    rows = []
    for i in range(300):
        a = number()
        rows.append((i, f"call +1 (555) {a} or at night +1 (555) {a} and not on day {rng.randrange(30)} of {rng.randrange(2000)} ok"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.fit(personal_data.count_labels(docs))
    text = "call +1 (555) 234-9876 or just 234-9876 at night on day 12 of 1999"
    odd = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, None, None), (2, "", 6)], "doc_id long, text string, found int")
    got = [(r["doc_id"], [(text[f["start"] : f["end"]], f["kind"], f["by_rule"]) for f in r["found"]]) for r in personal_data.find_personal_data(odd, model).collect()]
    both = (1, [("+1 (555) 234-9876", "phone", True), ("234-9876", "phone", False)])
    assert sorted(got, key=str) == sorted([both, both, (None, []), (2, [])], key=str)
    assert personal_data.find_personal_data(odd.limit(0), model).count() == 0
    nothing = personal_data.fit(personal_data.count_labels(odd.limit(0)))
    assert [len(r["found"]) for r in personal_data.find_personal_data(odd.limit(1), nothing).collect()] == [1]


def test_personal_data_query_counts_what_the_rules_find(spark):
    folder = data_dir("sf0.001")
    rows = {r["doc_id"]: r for r in personal_data.document_personal_data(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(rows) == len(docs) and any(r["spans"] for r in rows.values())
    for doc in docs:
        known = [(s, personal_data.KINDS[k], e) for s, k, e in _plain_rules(doc["text"] or "")]
        row = rows[doc["doc_id"]]
        assert [row[f"n_{k}"] for k in personal_data.KINDS] == [sum(k == x[1] for x in known) for k in personal_data.KINDS]
        places = ",".join(f"{k}:{s}:{e}" for s, k, e in known)
        assert row["base_sha256"] == hashlib.sha256(places.encode()).hexdigest()
        assert set(filter(None, places.split(","))) <= set(row["spans"].split(","))
