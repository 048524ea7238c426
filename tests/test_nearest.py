"""The nearest-place search against all pairs, also across the date line, at the poles and with ties."""

from __future__ import annotations

import math
import random

from stationlake.operators.nearest import nearest

PLACES = "kind string, id long, lat double, lon double"


def kilometres(a, b) -> float:
    north, east = (math.radians(b[i] - a[i]) / 2 for i in (0, 1))
    flat = math.sin(north) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(east) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(flat)))


def test_nearest_equals_all_pairs(spark):
    rng = random.Random(5)
    spots = [(-33.4, -70.6), (-33.41, -70.61), (0.0, 179.9), (0.0, -179.9), (89.9, 10.0), (89.9, -170.0), (-18.5, -70.3)]
    spots += [(rng.uniform(-56, -17), rng.uniform(-76, -66)) for _ in range(60)]
    asking = [("a" if i % 3 else "b", i, *spot) for i, spot in enumerate(spots)]
    asking += [("a", 900, None, None), ("nobody gives this", 901, -33.4, -70.6), (*asking[0][:1], 902, *asking[0][2:])]
    # Two of them share a place, so the lower id counts.
    giving = [("a" if i % 2 else "b", 100 + i, *rng.choice(spots), float(i)) for i in range(12)]
    giving += [("a", 50, *giving[1][2:4], 7.5)]
    rows = nearest(
        spark.createDataFrame(asking, PLACES), spark.createDataFrame(giving, PLACES + ", value double"), ["kind"], "id", "value"
    ).collect()
    assert len(rows) == len(asking)
    found = {r["id"]: r for r in rows}
    for kind, id_, lat, lon in asking:
        offers = [(round(kilometres((lat, lon), g[2:4]), 6), g[1], g[4]) for g in giving if g[0] == kind] if lat is not None else []
        best = min(offers, default=(None, None, None))
        got = found[id_]
        assert (got["source"], got["value"]) == best[1:]
        assert got["distance_km"] is best[0] is None or abs(got["distance_km"] - best[0]) < 1e-5


def test_nothing_to_ask_or_to_give(spark):
    none = spark.createDataFrame([], PLACES + ", value double")
    asking = spark.createDataFrame([("a", 1, 0.0, 0.0)], PLACES)
    assert nearest(asking.limit(0), none, ["kind"], "id", "value").count() == 0
    (row,) = nearest(asking, none, ["kind"], "id", "value").collect()
    assert (row["source"], row["value"], row["distance_km"]) == (None, None, None)
