"""The nearest place that can help out, found cell by cell instead of by comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

EARTH_KM = 6371.0
# Widths of cells, in earth radii: from about 60 m to one that holds the whole earth.
WIDTHS = tuple(2.56 / 4**i for i in range(9, -1, -1))
# Places in the cell of a place, on average, above which narrower cells are searched first.
CROWD = 4


def half_chord(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Half the straight line between two places given in degrees, in earth radii."""
    north = F.sin(F.radians(F.col(other_lat) - F.col(lat)) / 2)
    east = F.sin(F.radians(F.col(other_lon) - F.col(lon)) / 2)
    flat = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east
    return F.least(F.lit(1.0), F.sqrt(F.greatest(F.lit(0.0), flat)))


def _cell(lat: str, lon: str, width: float) -> list[Column]:
    """The cube of space a place lies in. Cubes have no date line and no poles."""
    level = F.cos(F.radians(lat))
    axes = (level * F.cos(F.radians(lon)), level * F.sin(F.radians(lon)), F.sin(F.radians(lat)))
    return [F.floor(axis / width) for axis in axes]


def _widths(giving: DataFrame) -> tuple[float, ...]:
    """The widths worth searching: from the widest whose cells are not crowded."""
    places = giving.select("lat", "lon").distinct()
    cells = F.inline(F.array(*(F.struct(F.lit(i).alias("i"), *(c.alias(a) for a, c in zip("xyz", _cell("lat", "lon", w)))) for i, w in enumerate(WIDTHS))))
    held = places.select(cells).groupBy("i", "x", "y", "z").count()
    crowds = held.groupBy("i").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("crowd")).collect()
    return WIDTHS[max((r["i"] for r in crowds if r["crowd"] <= CROWD), default=0) :]


def nearest(asking: DataFrame, giving: DataFrame, on: list[str], key: str, value: str) -> DataFrame:
    """Add ``value``, ``source`` and ``distance_km`` of the nearest row of ``giving`` that agrees in ``on``.

    Both sides have ``on``, ``key``, ``lat`` and ``lon`` (double, in degrees);
    no row of ``giving`` lacks a position. Of equally near ones the lowest
    ``key`` counts. Rows for which there is none, or that have no position,
    get NULLs.

    A row looks into its own cell and those around it. What it finds no
    farther away than a cell's width is the nearest of all; rows without such
    a find look again with wider cells. So only rows far from any help are
    compared with distant places. The closer the places lie together, the
    narrower the first cells, so a denser network makes no more comparisons
    for each row.
    """
    found = (F.lit(None).cast(giving.schema[value].dataType), F.lit(None).cast(giving.schema[key].dataType), F.lit(None).cast("double"))
    nothing = dict(zip((value, "source", "distance_km"), found))
    done, open_rows = asking.where("lat is null or lon is null").withColumns(nothing), asking.where("lat is not null and lon is not null")
    axes = ("x", "y", "z")
    for width in _widths(giving):
        around = [
            F.explode(F.array(cell - 1, cell, cell + 1)).alias(axis) for axis, cell in zip(axes, _cell("lat", "lon", width))
        ]
        # Rows at one place that ask for the same thing look only once.
        looking = open_rows.select(*on, "lat", "lon").distinct()
        for part in around:
            looking = looking.select("*", part)
        # Every place is on the globe's surface, and so is some of each cell that holds one.
        middle = F.sqrt(sum((F.col(axis) + 0.5) * (F.col(axis) + 0.5) for axis in axes)) * width
        looking = looking.where(F.abs(middle - 1) <= 0.87 * width)
        offered = giving.select(
            *on,
            *(cell.alias(axis) for axis, cell in zip(axes, _cell("lat", "lon", width))),
            F.col("lat").alias("to_lat"),
            F.col("lon").alias("to_lon"),
            F.col(key).alias("source"),
            value,
        )
        away = half_chord("lat", "lon", "to_lat", "to_lon").alias("away")
        best = (
            looking.join(offered, [*on, *axes])
            .select(*on, "lat", "lon", F.struct(away, "source", value).alias("offer"))
            .groupBy(*on, "lat", "lon")
            .agg(F.min("offer").alias("offer"))
        )
        if width != WIDTHS[-1]:
            # A little less than the width, so that rounding never hides a nearer place beyond the cells.
            best = best.where(F.col("offer.away") * 2 < width * 0.999999)
        tried = materialize(open_rows.join(best, [*on, "lat", "lon"], "left"), "nearest")
        km = (2 * EARTH_KM * F.asin("offer.away")).alias("distance_km")
        answer = tried.select(*asking.columns, F.col(f"offer.{value}").alias(value), "offer.source", km)
        done = done.unionByName(answer if width == WIDTHS[-1] else answer.where("source is not null"))
        open_rows = tried.where("offer is null").select(*asking.columns)
        if width != WIDTHS[-1] and open_rows.isEmpty():
            break
    return done
