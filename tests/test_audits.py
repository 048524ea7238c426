"""Repeated-reading audit on hand-built wind rows, against a brute-force answer."""

from __future__ import annotations

from stationlake.operators.audit import WIND_VALUES, repeated_wind

COLS = ["id", "fk_estacion", "fk_momento", "fk_fecha", *WIND_VALUES]
SCHEMA = (
    "id long, fk_estacion long, fk_momento long, fk_fecha long, intensidad_viento_maximo_6h float, "
    "intensidad_viento_maximo_hoy float, intensidad_viento_maximo_manana float, "
    "direccion_del_viento string, intensidad_del_viento float"
)

ROWS = [
    # two exact copies
    (1, 10, 100, 1, 5.0, 6.0, 7.0, "N", 2.0),
    (2, 10, 100, 1, 5.0, 6.0, 7.0, "N", 2.0),
    # copies that are NULL in the same columns
    (3, 10, 101, 1, None, None, None, None, None),
    (4, 10, 101, 1, None, None, None, None, None),
    (5, 10, 101, 1, None, None, None, None, None),
    # a NULL against a value
    (6, 11, 100, 1, 5.0, None, 7.0, "S", 2.0),
    (7, 11, 100, 1, 5.0, 3.0, 7.0, "S", 2.0),
    # same values, different day
    (8, 11, 102, 1, 1.0, 1.0, 1.0, "E", 1.0),
    (9, 11, 102, 2, 1.0, 1.0, 1.0, "E", 1.0),
    # one value differs in the third row
    (10, 12, 100, 3, 0.0, 0.0, 0.0, "O", 0.0),
    (11, 12, 100, 3, 0.0, 0.0, 0.0, "O", 0.0),
    (12, 12, 100, 3, 0.0, 0.0, 0.0, "NO", 0.0),
    # a single row, and rows without a station or slot
    (13, 13, 100, 1, 1.0, 1.0, 1.0, "N", 1.0),
    (14, None, 100, 1, 1.0, 1.0, 1.0, "N", 1.0),
    (15, None, 100, 1, 1.0, 1.0, 1.0, "N", 1.0),
    (16, 13, None, 1, 1.0, 1.0, 1.0, "N", 1.0),
    (17, 13, None, 1, 1.0, 1.0, 1.0, "N", 1.0),
]


def brute_force(rows):
    groups = {}
    for r in rows:
        d = dict(zip(COLS, r))
        if d["fk_estacion"] is None or d["fk_momento"] is None:
            continue
        groups.setdefault((d["fk_estacion"], d["fk_momento"]), []).append(d)
    out = []
    for (st, sl), g in groups.items():
        if len(g) < 2:
            continue
        variants = {tuple(x[c] for c in ["fk_fecha", *WIND_VALUES]) for x in g}
        out.append((st, sl, len(g), sorted(x["id"] for x in g), len(variants) == 1))
    return sorted(out)


def test_repeated_wind_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(
        (r["fk_estacion"], r["fk_momento"], r["n_rows"], list(r["ids"]), r["identical"])
        for r in repeated_wind(df).collect()
    )
    assert got == brute_force(ROWS)
    assert [g[4] for g in got] == [True, True, False, False, False]
