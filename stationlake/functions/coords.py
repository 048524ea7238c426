"""Coordinates of a feature: ``geometry.coordinates`` is [longitude, latitude]."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .json import DECIMAL_TEXT


def coordinate(coords: Column, index: int) -> Column:
    """Element ``index`` of the coordinate list as the nearest 32-bit float.

    A NULL list, a missing element, '' or text that is not a decimal number
    gives NULL.
    """
    e = F.get(coords, index)
    return F.when(e.rlike(DECIMAL_TEXT), e.try_cast("float"))


def coordinate_invalid(coords: Column, index: int) -> Column:
    """A present, non-empty element that is not a decimal number."""
    e = F.get(coords, index)
    return e.isNotNull() & (e != "") & ~e.rlike(DECIMAL_TEXT)


def longitude(coords: Column) -> Column:
    return coordinate(coords, 0)


def latitude(coords: Column) -> Column:
    return coordinate(coords, 1)
