"""Document quality on a graded scale, by ordinal regression on hashed text.

A cumulative-link model has one weight per hashed text feature, shared by all
grades, and one threshold between each grade and the next. A text's weighted
features give its place on a scale; the thresholds turn that place into the
probability of reaching each grade. From these follow the expected grade and
the tail probability by which documents are selected.

Features are a text's three-byte strings, by how often they occur, and how
much of the text repeats words, which tells boilerplate and keyword lists
apart from prose whatever their words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import labelled, texts

BUCKETS = 1 << 11
REPEAT_LEVELS = 10
SAMPLE_PER_GRADE = 2000
# Least probability of reaching the wanted grade for a document to be kept.
KEEP = 0.5
STRETCH = 1 << 20


def features(text: str) -> np.ndarray:
    """Hashed features of a whole text; all zero for an empty one."""
    out = np.zeros(BUCKETS + 2 * REPEAT_LEVELS, np.float32)
    words = text.split()
    if not words:
        return out
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), STRETCH):
        part = data[at : at + STRETCH + 2].astype(np.uint32)
        code = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    # Square roots keep the few most common strings from outweighing all others.
    out[:BUCKETS] = np.sqrt(counts / max(1, counts.sum()))
    runs = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    copies = 1 - len(set(words)) / len(words)
    for base, share in ((BUCKETS, runs), (BUCKETS + REPEAT_LEVELS, copies)):
        out[base + min(REPEAT_LEVELS - 1, int(share * REPEAT_LEVELS))] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Shared weights and rising thresholds; ``grades[0]`` is the lowest grade."""

    grades: tuple[int, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, x: np.ndarray) -> np.ndarray:
        """Per text: the probability of reaching each grade above the lowest."""
        return _sigmoid((x @ self.weights)[:, None] - self.thresholds)


def fit(sample: list[tuple[str, int]], *, steps: int = 400, ridge: float = 1e-4, rate: float = 0.05) -> Model:
    """Maximum likelihood on ``(text, grade)`` pairs.

    With a single grade in the sample every text gets it; an empty sample
    counts as the single grade 0.
    """
    grades = tuple(sorted({g for _, g in sample})) or (0,)
    weights, steps_between = np.zeros(BUCKETS + 2 * REPEAT_LEVELS), len(grades) - 1
    if not steps_between:
        return Model(grades, weights, np.empty(0))
    x = np.array([features(t) for t, _ in sample])
    y = np.searchsorted(grades, [g for _, g in sample])
    reached = (y[:, None] > np.arange(steps_between)).astype(float)
    share = reached.mean(axis=0)
    # Thresholds are the first one and the logs of the gaps to the next, so they always rise.
    edges = -np.log(share / (1 - share))
    shape = np.concatenate([edges[:1], np.log(np.maximum(np.diff(edges), 1e-3))])
    values = np.concatenate([weights, shape])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(y))
    for step in range(1, steps + 1):
        weights, shape = values[: len(weights)], values[len(weights) :]
        gaps = np.exp(shape[1:])
        edges = shape[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        above = np.hstack([np.ones((len(y), 1)), _sigmoid((x @ weights)[:, None] - edges), np.zeros((len(y), 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[rows, y] - above[rows, y + 1], 1e-9)
        # Derivative of the log-likelihood by each text's place and by each threshold.
        by_place = (slope[rows, y] - slope[rows, y + 1]) / chance
        by_edge = np.zeros((len(y), steps_between + 2))
        by_edge[rows, y] -= slope[rows, y] / chance
        by_edge[rows, y + 1] += slope[rows, y + 1] / chance
        by_edge = by_edge[:, 1:-1].mean(axis=0)
        later = np.cumsum(by_edge[::-1])[::-1]
        gradient = np.concatenate([x.T @ by_place / len(y) - ridge * weights, later[:1], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights, shape = values[: len(weights)], values[len(weights) :]
    return Model(grades, weights, shape[0] + np.concatenate([[0.0], np.cumsum(np.exp(shape[1:]))]))


def grade(
    docs: DataFrame,
    model: Model,
    *,
    wanted: int,
    keep: float = KEEP,
    text_col: str = "text",
) -> DataFrame:
    """Every row with ``expected_grade``, ``tail_probability`` and ``keep``.

    ``tail_probability`` is the chance of reaching grade ``wanted`` or more;
    rows with at least ``keep`` of it are to be kept. A null or empty text has
    no features and is graded by the thresholds alone. Repeated rows are
    graded each; an empty table gives an empty result. Other columns are kept
    as they are; those already named like an added one are replaced.
    """
    texts.small_batches(docs.sparkSession)
    added = ("expected_grade", "tail_probability", "keep")
    columns = [docs[c] for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*columns).alias("row"), docs[text_col].cast("string").alias("text"))
    reaches = [i for i, g in enumerate(model.grades) if g >= wanted]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = np.diff(model.grades)
        for part, values in texts.text_runs(batches):
            reach = model.reach(np.array([features(v) for v in values]))
            expected = model.grades[0] + reach @ gaps
            # All grades at or above the wanted one; certain if even the lowest is, impossible if none is.
            if not reaches:
                tail = np.zeros(len(values))
            else:
                tail = reach[:, reaches[0] - 1] if reaches[0] else np.ones(len(values))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(expected, pa.float64()), pa.array(tail, pa.float64())],
                ["row", "expected_grade", "tail_probability"],
            )

    kind = rows.schema["row"].dataType.simpleString()
    graded = rows.mapInArrow(apply, f"row {kind}, expected_grade double, tail_probability double")
    return graded.select(
        "row.*", "expected_grade", "tail_probability", (F.col("tail_probability") >= keep).alias("keep")
    )


def rating() -> Column:
    """Grade of a labelled document: 0 poor text, 1 sound text with toxic parts, 2 sound and clean."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def fit_on_labels(spark: SparkSession, docs: DataFrame, folder: str) -> Model:
    """The model for the rated documents of a folder, from at most ``SAMPLE_PER_GRADE`` of each grade."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit(labelled.sample_texts(docs, labels, rating(), SAMPLE_PER_GRADE, values=(0, 1, 2)))


def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose text is sound enough to train on; all of them where the labels don't tell grades apart."""
    model = fit_on_labels(spark, docs, folder)
    if len(model.grades) < 2:
        return docs
    return grade(docs, model, wanted=1).where("keep").select(docs.columns)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether its text is sound enough to train on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    graded = grade(docs.select("doc_id", "text"), fit_on_labels(spark, docs, folder), wanted=1)
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")
