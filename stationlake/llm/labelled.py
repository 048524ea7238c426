"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Characters taken from one text at most, and the number of parts they come from in a longer one.
TEXT_CHARS = 20_000
PARTS = 20


def sample_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    per_value: int,
    *,
    values: tuple[int, ...],
    text_chars: int = TEXT_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[tuple[str, int]]:
    """At most ``per_value`` texts of each label value, as ``(text, value)``.

    Rows are taken in the order of a hash of their id, so the sample does not
    depend on partitioning. Ids are chosen from the narrow label table first;
    only the chosen rows' texts are read out, through a broadcast of at most
    ``per_value * len(values)`` ids. Of a text longer than ``text_chars``,
    evenly spaced parts of that length in all are taken, so the sample's size
    is bounded. Null texts read as empty; rows with a null label are left out.
    """
    rated = labels.select(labels[id_col].alias("id"), label.cast("int").alias("value")).distinct()
    chosen = None
    for value in values:
        part = rated.where(F.col("value") == value).orderBy(F.xxhash64("id"), "id").limit(per_value)
        chosen = part if chosen is None else chosen.unionByName(part)
    whole, part = docs[text_col], text_chars // PARTS
    starts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.floor(i * F.length(whole) / PARTS).cast("int") + 1)
    parts = F.array_join(F.transform(starts, lambda i: F.substring(whole, i, F.lit(part))), " ")
    texts = docs.select(docs[id_col].alias("id"), F.when(F.length(whole) > text_chars, parts).otherwise(whole).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id").collect()
    return [(r["text"] or "", r["value"]) for r in rows]
