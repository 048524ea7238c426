"""Token counts, packing, fuzzy fingerprints, preference pairs and the whole pipeline."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stationlake.llm import fuzzy_hash, packing, preference, token_counts
from support import data_dir

ODD = ["", None, "a  b\n\n c \t d", "don't stop<|endoftext|>now <|endoftext|> x", "ÀÉ ñandú 123,45", " lead", "x" * 3000, "é" * 20]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def some_texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé,.'", k=rng.randint(1, 9))) for _ in range(3000)]
    return [*ODD, *(rng.choice([" ", "\n"]).join(rng.choices(words, k=k)) for k in (5, 50, 500, 9000, 30_000))]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")


def test_token_counts_equal_the_plain_encoding(spark):
    texts = some_texts()
    plain = Tokenizer.from_file(vocabulary(token_counts.VOCABULARY))
    got = token_counts.count_tokens(frame(spark, texts), vocabulary(token_counts.VOCABULARY)).orderBy("doc_id").collect()
    want = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r["n_tokens"] for r in got] == want
    assert [r["n_bytes"] for r in got] == [len((t or "").encode()) for t in texts]
    assert [r["over_limit"] for r in got] == [n > 512 for n in want]
    assert token_counts.count_tokens(frame(spark, texts).limit(0), vocabulary(token_counts.VOCABULARY)).count() == 0


def test_packing_is_an_exact_round_trip(spark):
    texts = some_texts() * 3
    plain = Tokenizer.from_file(vocabulary(packing.VOCABULARY))
    rows = packing.pack(frame(spark, texts), vocabulary(packing.VOCABULARY)).collect()
    by_doc: dict[int, list] = {}
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == list(range(0, len(ids), packing.CAPACITY))
        for r in pieces:
            held = np.array(ids[r["start"] : r["start"] + packing.CAPACITY], "<u4")
            assert (r["length"], r["ids_crc32"]) == (len(held), zlib.crc32(held.tobytes()))
    for held in by_sequence.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY


def test_plan_uses_as_few_sequences_as_can_be():
    rng = random.Random(8)
    counts: dict[int, int] = {}
    for _ in range(20_000):
        length = min(4096, int(rng.lognormvariate(6.5, 1)) + 1)
        counts[length] = counts.get(length, 0) + 1
    slots = packing.plan(counts)
    length = np.repeat(list(counts), list(counts.values()))
    rank = np.concatenate([np.arange(n) for n in counts.values()])
    sequence, _ = slots.place(length, rank)
    assert np.bincount(sequence, length).max() <= 4096
    assert sequence.max() + 1 <= 1.002 * -(-length.sum() // 4096) + 1
    # Greedy filling leaves 6 and 3 in a bin of 10; 2 + 2 fit the widened gap tightly.
    assert packing.mix(np.bincount([6, 3, 2, 2], minlength=11), 10) == [6, 2, 2]


def test_fuzzy_fingerprints():
    rng = random.Random(1)
    text, other = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(900)) for _ in range(2))
    whole = fuzzy_hash.fingerprint(text)
    assert fuzzy_hash.likeness(whole, fuzzy_hash.fingerprint(text)) == 1
    edited = text[:3000] + "one small change" + text[3010:]
    assert fuzzy_hash.likeness(whole, fuzzy_hash.fingerprint(edited)) > 0.9
    assert fuzzy_hash.likeness(whole, fuzzy_hash.fingerprint(text + text[: len(text) // 2])) > 0.5
    assert fuzzy_hash.likeness(whole, fuzzy_hash.fingerprint(other)) == 0
    assert fuzzy_hash.fingerprint("") == "0::" and fuzzy_hash.likeness("0::", whole) == 0
    assert fuzzy_hash.likeness(None, whole) == 0
    # Texts longer than one stretch are hashed as a whole.
    assert fuzzy_hash.fingerprint("ab" * (1 << 20)) != fuzzy_hash.fingerprint("ab" * (1 << 20) + "c")


def test_fuzzy_fingerprint_columns(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, None)], "doc_id long, text string, row string")
    got = fuzzy_hash.add_fingerprints(docs, {"text": "fingerprint"}).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "x", fuzzy_hash.fingerprint("some text")), (2, None, "0::")]


def test_preference_pairs(spark):
    # Chat turns made up for the test.
    shared = [(0, "system", "Be kind."), (1, "user", "Hello?")]
    good, bad = [(2, "assistant", "Hi! <|end|>"), (3, "user", None)], [(2, "assistant", "No.")]
    rows = [(1, side, *t) for side, more in (("chosen", good), ("rejected", bad)) for t in [*shared, *more, shared[0]]]
    rows += [(2, side, *t) for side in ("chosen", "rejected") for t in shared]
    rows += [(3, "chosen", None, None, "alone"), (None, "chosen", 0, "user", "lost"), (4, None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    one, equal, alone = preference.format_pairs(turns).orderBy("pair_id").collect()
    assert one["prompt"] == "<|turn|>system\nBe kind.<|end|>\n<|turn|>user\nHello?<|end|>\n"
    assert one["shared_turns"] == 2
    assert [tuple(s) for s in one["chosen"]] == [
        ("<|turn|>assistant\n", False),
        ("Hi! < |end|><|end|>\n", True),
        ("<|turn|>user\n", False),
        ("<|end|>\n", False),
    ]
    assert [tuple(s) for s in one["rejected"]] == [("<|turn|>assistant\n", False), ("No.<|end|>\n", True)]
    assert (equal["shared_turns"], equal["chosen"], equal["rejected"]) == (2, [], [])
    assert (alone["prompt"], len(alone["chosen"]), alone["rejected"]) == ("", 2, [])
    assert preference.format_pairs(turns.limit(0)).count() == 0


def test_a_packed_sequence_can_be_rebuilt(spark):
    texts = some_texts()
    plain = Tokenizer.from_file(vocabulary(packing.VOCABULARY))
    rows = packing.pack(frame(spark, texts), vocabulary(packing.VOCABULARY), with_ids=True).orderBy("doc_id", "start").collect()
    whole = {i: [x for r in rows if r["doc_id"] == i for x in r["ids"]] for i in range(len(texts))}
    assert whole == {
        i: [*plain.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)
    }


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sound = corpus_pipeline.keep_sound_texts(spark, docs, folder)
    assert sound.columns == docs.columns and 0 < sound.count() < docs.count()
    packed = corpus_pipeline.run(spark, folder).collect()
    by_sequence: dict[int, list] = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["ids"]))
    for held in by_sequence.values():
        ids = [x for _, part in sorted(held) for x in part]
        assert [offset for offset, _ in sorted(held)][0] == 0 and len(ids) <= packing.CAPACITY
    assert packed


def test_pipeline_stages_with_odd_rows_and_without_labels(spark, scratch):
    folder = data_dir("sf0.001")
    rows = [(None, None, None), (1, "", "x"), (1, "", "x"), (2, "some words here", None), (None, "some words here", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_chars", F.length("text").cast("long"))
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_sound_texts(spark, docs, scratch).count() == len(rows)
    for stage in (corpus_pipeline.keep_sound_texts, corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_benchmark_leaks):
        assert stage(spark, docs.limit(0), folder).count() == 0
        assert stage(spark, docs, folder).columns == docs.columns
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_benchmark_leaks):
        assert stage(spark, docs, folder).count() == len(rows)
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() == len(rows)
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), folder).count() == 0
