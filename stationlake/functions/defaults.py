"""API defaults for missing values: '' for text and 0 for numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_default(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


def number_default(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast("float"))
