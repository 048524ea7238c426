"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic
text. Each document is cut into windows of a few words, and every window is
compressed with both. A window that the toxic dictionary shortens clearly
more than the ordinary one reads like toxic text. How much a window must gain
to count, and how gains add up to a document's probability, is calibrated on
labelled texts that the dictionaries have not seen.

Toxic documents consist mostly of ordinary prose, so a dictionary trained on
them whole would learn prose. Its training text is therefore narrowed to words
with letter groups found in many different contexts in toxic documents and
hardly any in ordinary ones. Counting contexts rather than occurrences keeps copies of one
document from lending their prose this weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import labelled, texts

WORD = re.compile(rb"[^\s\x21-\x2f\x3a-\x40]+")
WINDOW_WORDS = 8
# Bytes of the letter groups that tell toxic words, and how many word pairs one must at least exceed.
GRAM = 6
RARE = 6
# Occurrences of one word in the toxic dictionary's training text.
WORD_SAMPLES = 20
SAMPLE_PER_LABEL = 3000
# Pieces of an ordinary text that its dictionary is trained on at most, and their size.
PIECES = 10
PIECE_BYTES = 400
ORDINARY_BYTES = 16 * 1024
TOXIC_BYTES = 8 * 1024
THRESHOLD = 0.3


def words(text: str) -> list[bytes]:
    return WORD.findall(text.lower().encode())


def windows(text: str) -> list[bytes]:
    """Runs of ``WINDOW_WORDS`` words, spaced like running text; one empty window for a text without words."""
    w = words(text)
    return [b" %b " % b" ".join(w[i : i + WINDOW_WORDS]) for i in range(0, len(w), WINDOW_WORDS)] or [b" "]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Dictionary content trained on the samples; the samples themselves where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _prose_samples(ordinary: list[str]) -> list[bytes]:
    """Up to ``PIECES`` pieces from all over each text, evenly spaced."""
    samples = []
    for data in (t.lower().encode() for t in ordinary):
        step = max(PIECE_BYTES, -(-len(data) // PIECES))
        samples += [data[i : i + PIECE_BYTES] for i in range(0, len(data), step)]
    return samples


def _grams(word: bytes) -> set[bytes]:
    """The word's strings of ``GRAM`` bytes, with a space before and after it."""
    word = b" %b " % word
    return {word[i : i + GRAM] for i in range(max(1, len(word) - GRAM + 1))}


def _toxic_samples(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Each toxic text reduced to the words that set toxic texts apart, any word at most ``WORD_SAMPLES`` times."""

    def contexts(sample: list[str]) -> tuple[Counter[bytes], int]:
        """In how many different word pairs each gram occurs, and the number of pairs."""
        pairs, count = set(), Counter()
        for text in sample:
            before = b""
            for word in words(text):
                if (pair := hash((before, word))) not in pairs:
                    pairs.add(pair)
                    count.update(_grams(word))
                before = word
        return count, len(pairs) + 1

    (mine, n_mine), (other, n_other) = contexts(toxic), contexts(ordinary)
    share = n_mine / n_other
    telling = {g for g, n in mine.items() if n > RARE + 8 * share * (other[g] + 1)}
    samples, used = [], Counter()
    for text in toxic:
        kept = [w for w in set(words(text)) if used[w] < WORD_SAMPLES and not telling.isdisjoint(_grams(w))]
        used.update(kept)
        if kept:
            samples.append(b" %b " % b" ".join(sorted(kept)))
    return samples


@dataclass
class Model:
    """Both dictionaries, the gain a window needs, and the logistic weights over a document's gains."""

    ordinary: bytes
    toxic: bytes
    slack: float = 0.0
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def compressors(self):
        import zstandard

        # An exhaustive match search, so that the lengths differ by the added text and not by chance.
        params = zstandard.ZstdCompressionParameters(
            window_log=16, hash_log=14, chain_log=14, search_log=4, min_match=5, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        out = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=params)
            out.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=params))
        return out

    def gains(self, values: list[str], compressors) -> list[np.ndarray]:
        """Bytes each window of each text saves under the toxic dictionary."""
        cut = [windows(v) for v in values]
        flat = [w for c in cut for w in c]
        plain, toxic = (
            np.fromiter((len(s) for s in c.multi_compress_to_buffer(flat, threads=0)), np.int32, len(flat))
            for c in compressors
        )
        return np.split(plain - toxic, np.cumsum([len(c) for c in cut])[:-1])

    def features(self, gains: list[np.ndarray]) -> np.ndarray:
        """Per text: mean gain and share of windows beyond the slack, largest gain, constant."""
        rows = [
            (np.sqrt(np.clip(g - self.slack, 0, None).mean()), np.sqrt((g > self.slack).mean()), g.max() / 8, 1.0)
            for g in gains
        ]
        return np.array(rows).reshape(-1, 4)

    def scores(self, gains: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(gains) @ np.array(self.weights)))


def fit(sample: list[tuple[str, int]], rate: float | None = None) -> Model:
    """Train on ``(text, label)`` pairs: two thirds make the dictionaries, the rest calibrates.

    ``rate`` is the share of toxic texts to expect, where the sample has
    another. Without toxic or without ordinary texts, every text gets about
    the share of toxic ones in the sample (0 for an empty sample) as its score.
    """
    by_label = [[(t, y) for t, y in sample if bool(y) == want] for want in (True, False)]
    toxic, ordinary = ([t for i, (t, _) in enumerate(rows) if i % 3] for rows in by_label)
    held = [row for rows in by_label for row in rows[::3]]
    model = Model(b"", b"")
    if toxic and ordinary:
        model = Model(_dictionary(_prose_samples(ordinary), ORDINARY_BYTES), _dictionary(_toxic_samples(toxic, ordinary), TOXIC_BYTES))
    gains = model.gains([t for t, _ in held], model.compressors()) if held else []
    y = np.array([float(bool(v)) for _, v in held])
    calm = [g for g, v in zip(gains, y) if not v]
    model.slack = float(np.quantile(np.concatenate(calm), 0.9)) if calm else 0.0
    x, w = model.features(gains), np.zeros(4)
    ridge = np.diag([0.01, 0.01, 0.01, 0.001])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    if rate and 0 < rate < 1 and 0 < y.mean() < 1:
        w[3] += np.log(rate / (1 - rate)) - np.log(y.mean() / (1 - y.mean()))
    model.weights = tuple(w.tolist()) if len(held) else (0.0, 0.0, 0.0, -30.0)
    return model


def score_toxicity(
    docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """``(doc_id, score, predicted)`` for every whole text.

    Null and empty texts hold no toxic window and get the lowest score.
    Repeated rows are scored each; an empty table gives an empty result;
    further columns are ignored.
    """
    texts.small_batches(docs.sparkSession)
    rows = texts.id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for part, values in texts.text_runs(batches):
            scores = model.scores(model.gains(values, compressors))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    scored = rows.mapInArrow(score, f"id {kind}, score double")
    return scored.select(
        F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def held_out(doc_id: Column) -> Column:
    """The quarter of documents kept away from training, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    sample = labelled.sample_texts(docs, labels, F.col("toxic"), SAMPLE_PER_LABEL, values=(0, 1))
    model = fit(sample, labels.agg(F.avg("toxic")).first()[0])
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
