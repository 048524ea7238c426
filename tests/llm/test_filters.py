"""Toxicity, quality, URL rules and benchmark leaks on small invented texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from stationlake.llm import decontamination, quality, toxicity, url_filter

PLAIN = "the of and river stone valley morning letter window garden paper market bridge winter summer".split()
# Made up for the test: stand-ins for words found in toxic texts only.
RUDE = "grobbelus snarkvile dreckomat pfuibah".split()


def prose(rng: random.Random, n: int, extra: tuple[str, ...] = ()) -> str:
    words = [rng.choice(PLAIN) + rng.choice(["", "s", "ing", "er"]) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def docs_of(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(5)
    sample = [(prose(rng, 80, tuple(rng.choices(RUDE, k=4)) if i % 3 == 0 else ()), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.fit(sample)
    fresh = [prose(rng, 80), prose(rng, 80, tuple(RUDE)), None, "", prose(rng, 20_000)]
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs_of(spark, fresh), model).collect()}
    assert [got[i]["predicted"] for i in range(5)] == [0, 1, 0, 0, 0]
    assert got[2]["score"] == got[3]["score"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


@pytest.mark.parametrize("sample", [[], [("only ordinary text here", 0)] * 6])
def test_toxicity_without_toxic_examples_calls_nothing_toxic(spark, sample):
    got = toxicity.score_toxicity(docs_of(spark, ["some text", None]), toxicity.fit(sample)).collect()
    assert [r["predicted"] for r in got] == [0, 0]


def test_quality_orders_grades(spark):
    rng = random.Random(3)

    def text(grade: int) -> str:
        words = prose(rng, 60).split()
        return {0: " ".join(w.upper() + "!!" for w in words), 1: " | ".join(words), 2: " ".join(words)}[grade]

    model = quality.fit([(text(i % 3), i % 3) for i in range(150)])
    assert model.grades == (0, 1, 2) and model.thresholds[0] < model.thresholds[1]
    rows = quality.grade(docs_of(spark, [text(0), text(1), text(2), None, ""]), model, wanted=1).collect()
    expected = {r["doc_id"]: r["expected_grade"] for r in rows}
    assert expected[0] < 0.5 < expected[1] < 1.5 < expected[2]
    assert [r["keep"] for r in sorted(rows)][:3] == [False, True, True]
    assert expected[3] == expected[4]
    assert rows[0]["row"] == "kept"


def test_quality_with_one_grade_or_none():
    for sample, want in (([("a text", 4)] * 3, (4,)), ([], (0,))):
        model = quality.fit(sample)
        assert model.grades == want and len(model.thresholds) == 0


URLS = [
    # url, host, path, rule, verdict
    ("https://WWW.Example.net/en/1?x=/de/", "www.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
    ("http://a.example.com/de/#top", "a.example.com", "/de/", "example.com/de/", "block"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("http://x.org/fr/sex/casino", "x.org", "/fr/sex/casino", "org/fr/", "allow"),
    ("http://x.org/sex-casino", "x.org", "/sex-casino", None, "block"),
    ("http://x.org/sex-sex", "x.org", "/sex-sex", None, "allow"),
    ("http://x.org/essex/grapeporno", "x.org", "/essex/grapeporno", None, "allow"),
    ("http://x.org/porn", "x.org", "/porn", None, "block"),
    ("http://x.org/bet-bets-betting", "x.org", "/bet-bets-betting", None, "allow"),
    ("http://x.org/free-slots", "x.org", "/free-slots", None, "block"),
    ("http://x.org/ads/tracker.js", "x.org", "/ads/tracker.js", None, "block"),
    ("http://cheap-pharmacy.org/", "cheap-pharmacy.org", "/", None, "block"),
    ("http://x.org/adult-education", "x.org", "/adult-education", None, "allow"),
    ("http://x.org/free-software", "x.org", "/free-software", None, "allow"),
    ("http://net?porn", "net", "", None, "block"),
    ("no-scheme.net/a", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [u[1:] for u in URLS]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_benchmark_items_are_found_verbatim_and_paraphrased(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    fresh = lambda n: [("".join(rng.choices(letters, k=7))) for _ in range(n)]
    items = [fresh(30) for _ in range(12)]
    reworded = [w if i % 5 else "other" for i, w in enumerate(items[1])]
    unfinished = items[2][:20] + fresh(10)
    texts = [
        " ".join(fresh(200) + items[0] + fresh(200)),
        " ".join(fresh(90) + reworded + fresh(90)),
        " ".join(fresh(90) + unfinished + fresh(90)),
        " ".join(fresh(400)),
        None,
        "",
        " ".join(fresh(3000) + items[3] + items[4]),
    ]
    rows = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "too short")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = decontamination.find_items(docs_of(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[m["item_id"] for m in r["matches"]] for r in found] == [[0], [1], [2], [], [], [], [3, 4]]
    nothing = decontamination.find_items(docs_of(spark, texts), benchmark.limit(0)).collect()
    assert all(r["matches"] == [] for r in nothing)
    # The answer to item 2 is missing from its document; item 0 has its answer there, item 1 has none.
    answers = {0: " ".join(items[0][-5:]), 2: " ".join(items[2][-5:])}
    rows = [(i, " ".join(items[i]), answers.get(i)) for i in range(3)]
    answered = spark.createDataFrame(rows, "item_id long, text string, answer string")
    found = decontamination.find_items(docs_of(spark, texts[:3]), answered, answer_col="answer").orderBy("doc_id")
    assert [[m["item_id"] for m in r["matches"]] for r in found.collect()] == [[0], [1], []]


def test_whole_items_of_a_large_benchmark_are_found(spark):
    rng = random.Random(4)
    fresh = lambda n: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)]
    items = [" ".join(fresh(30)) for _ in range(3000)]
    copied = rng.sample(range(3000), 60)
    texts = [" ".join([*fresh(rng.randrange(100)), items[i], *fresh(50)]) for i in copied]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(docs_of(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[m["item_id"] for m in r["matches"]] for r in found] == [[i] for i in copied]


def test_long_items_are_found(spark):
    rng = random.Random(6)
    fresh = lambda n: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)]
    items = [fresh(n) for n in (97, 600, 3000)]
    texts = [" ".join(fresh(130) + item + fresh(70)) for item in items] + [" ".join(items[2][:1000])]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_items(docs_of(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[(m["item_id"], m["common"]) for m in r["matches"]] for r in found] == [[(0, 1)], [(1, 1)], [(2, 1)], []]


def test_short_items_are_found_word_for_word(spark):
    texts = ["so, who wrote the old green book? nobody", "who wrote the green old book", "the book", None]
    benchmark = spark.createDataFrame([(1, "Who wrote the old green book"), (2, "The book."), (3, "?!")], "item_id long, text string")
    found = decontamination.find_items(docs_of(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[m["item_id"] for m in r["matches"]] for r in found] == [[1], [], [2], []]


def test_a_reworded_item_is_nearer_in_the_latent_space(spark):
    """Half of an item's telling words are exchanged for words that keep the same company."""
    rng = random.Random(12)
    topics = [[f"{side}{t}x{i}" for i in range(8) for side in ("left", "right")] for t in range(40)]
    common = [f"common{i}" for i in range(30)]
    passage = lambda t: [w for _ in range(20) for w in (rng.choice(topics[t]), rng.choice(common))]
    docs = docs_of(spark, [" ".join(passage(i % 40)) for i in range(800)])
    words = lambda topic: [w for i in range(8) for w in (f"{topic}x{i}", common[i], common[i + 9])]
    items = [" ".join(words(f"{side}{t}")) for t in range(40) for side in ("left", "right")]
    item, reworded = items[6:8]
    usage = decontamination.word_usage(docs)
    terms = decontamination.Terms.of([decontamination.words(i) for i in items], usage.weight)
    basis = decontamination.latent_basis(usage, [], terms, 40)

    def cosine(space):
        x, y = (w @ space[rows] for w, rows in (terms.vector(decontamination.words(t)) for t in (item, reworded)))
        return float(x @ y / np.linalg.norm(x) / np.linalg.norm(y))

    assert cosine(np.eye(len(terms), dtype=np.float32)) < decontamination.MIN_COSINE
    assert cosine(basis) > 0.8
    # Two of three words are in their places, so the reworded text counts as the item it was made from.
    benchmark = spark.createDataFrame([(6, item)], "item_id long, text string")
    found = decontamination.find_items(docs_of(spark, [reworded]).unionByName(docs), benchmark, dimensions=40)
    assert [m["item_id"] for m in found.where("text = '" + reworded + "'").first()["matches"]] == [6]


def test_every_document_tells_which_words_keep_company(spark):
    """Only 8 of 6,000 documents hold both of two words, and they alone tell that these belong together."""
    rng = random.Random(3)
    common = [f"common{i}" for i in range(30)]
    about = [" ".join(["leftmost", "rightmost", *rng.sample(common, 12)]) for _ in range(8)]
    others = [" ".join(rng.choices(common, k=12)) for _ in range(5992)]
    usage = decontamination.word_usage(docs_of(spark, about + others))
    terms = decontamination.Terms.of([[b"leftmost"], [b"rightmost"]], usage.weight, np.flatnonzero(usage.used))
    basis = decontamination.latent_basis(usage, [], terms, 31)
    x, y = (w @ basis[rows] for w, rows in (terms.vector([word]) for word in (b"leftmost", b"rightmost")))
    assert usage.total == 6000 and usage.used[decontamination.buckets([b"leftmost"])] == 8
    assert x @ y > 0.9 * np.linalg.norm(x) * np.linalg.norm(y) > 0


def test_counting_company_takes_little_memory():
    """Beside the signs and the sums, of 19 MB each, there is one matrix of 17 MB, however many parts there are."""
    rng = np.random.default_rng(8)
    parts = (np.unique(rng.integers(0, decontamination.BUCKETS, 20)) for _ in range(5000))
    tracemalloc.start()
    decontamination.keep_company(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_only_places_with_enough_words_of_an_item_are_projected():
    """All of an item's words lie apart in one text, which is told without the latent space, and together in the other."""
    rng = random.Random(7)
    fresh = lambda n: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)).encode() for _ in range(n)]
    items = [fresh(30), fresh(70)]
    terms = decontamination.Terms.of(items, np.ones(decontamination.BUCKETS, np.float32))
    search = decontamination.Search([0, 1], items, [[], []], {}, [0, 1], np.zeros((0, 0)), terms, basis=None)
    apart = [w for word in items[0] + items[1] for w in [word, *fresh(20)]]
    assert list(search.candidates(apart)) == []

    text = fresh(300) + items[1] + fresh(500) + items[0][::-1] + fresh(10)
    used, stride = decontamination.buckets(text), decontamination.STRIDE
    halves = -(-len(text) // stride)
    for first, last in ((0, halves), (5, 9), (halves - 3, halves)):
        held = search.hold_enough(used, first, last, np.array([0, 1]))
        for i, item in enumerate(items):
            reach = -(-len(item) // stride)
            around = [set(text[max(0, h - reach) * stride : (h + 2 + reach) * stride]) for h in range(first, last)]
            assert held[:, i].tolist() == [sum(w in a for w in item) >= 0.6 * len(item) for a in around]
