"""A small, hand-built feed used by several tests. All names, codes and values are made up.

Five stations are loaded in order (ids 1 to 5), then five reading polls
are ingested. The polls exercise the falsy rule, shared slots, a late
earlier time, a reading filed under the fetch day and an unknown station.
"""

from __future__ import annotations

import datetime as dt
import json

from stationlake import schemas

UTC = dt.timezone.utc

STATIONS = [
    # code, name, longitude, latitude, altitude
    (101, "Cerro Alto", "-72.5", "-36.75", 120),
    (102, "Arenal", "-73.0", "-37.5", 0),
    (103, "Bosque", "-71.25", "-35.0", 640),
    (104, "Duna", "-70.5", "-30.25", 15),
    (105, "Estero", "-72.0", "-38.5", 300),
]

# fetched_at, code, momento, direction, wind, humidity, temperature (JSON values; ... means absent)
READINGS = [
    ("2024-01-10 15:05:00", 101, "2024-01-10 15:00:00", 225, 12, 40, 21.5),
    ("2024-01-10 15:05:00", 102, "2024-01-10 15:00:00", 0, 0, "0", 0),
    ("2024-01-10 15:05:00", 999, "2024-01-10 14:00:00", 10, 1, 50, 18),
    ("2024-01-10 15:20:00", 101, "2024-01-10 15:00:00", 230, 14, 38, 22),
    ("2024-01-10 15:20:00", 103, "2024-01-10 15:15:00", 180, 25, 20, 30),
    ("2024-01-10 15:35:00", 103, "2024-01-10 14:45:00", 170, 20, 25, 28),
    ("2024-01-11 00:05:00", 101, "2024-01-10 23:45:00", "", 3, 70, -1.5),
    ("2024-01-11 00:05:00", 105, "2024-01-10 23:45:00", "NE", 2, 80, 9),
    ("2024-01-11 09:05:00", 101, "2024-01-11 09:00:00", 90, 5, None, 12),
]

STATION_FETCH = "2024-01-09 12:00:00"


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def poll_name(fetched: str) -> str:
    return _ts(fetched).strftime("%Y%m%dT%H%M%SZ") + "_s000.json"


def feed_rows():
    """(polls, features) rows for the station load and the reading polls."""
    polls, feats = [], []
    name = poll_name(STATION_FETCH)
    t = _ts(STATION_FETCH)
    polls.append((name, "estaciones", t, t, 200, 1000, True))
    for pos, (code, nombre, lon, lat, alt) in enumerate(STATIONS):
        props = {
            "CodigoNacional": code,
            "nombreEstacion": nombre,
            "altura": alt,
            "provincia": "Norte",
            "comuna": "Uno",
            "region": "Centro",
            "NumeroRegion": 8,
        }
        feats.append((name, pos, [lon, lat], json.dumps(props)))
    positions: dict[str, int] = {}
    for fetched, code, momento, direction, wind, hum, temp in READINGS:
        name = poll_name(fetched)
        if name not in positions:
            positions[name] = 0
            t = _ts(fetched)
            polls.append((name, "lecturas", t, t, 200, 1000, True))
        props = {"CodigoNacional": code, "momento": momento}
        for key, value in (
            ("direccionDelViento", direction),
            ("intensidadDelViento", wind),
            ("humedad", hum),
            ("temperatura", temp),
        ):
            props[key] = value
        feats.append((name, positions[name], ["-72.0", "-36.0"], json.dumps(props)))
        positions[name] += 1
    return polls, feats


def write_feed(spark, folder: str, polls=None, feats=None) -> None:
    if polls is None:
        polls, feats = feed_rows()
    spark.createDataFrame(polls, schemas.FEED_POLLS).coalesce(1).write.parquet(f"{folder}/feed_polls.parquet")
    spark.createDataFrame(feats, schemas.FEED_FEATURES).coalesce(1).write.parquet(f"{folder}/feed_features.parquet")
