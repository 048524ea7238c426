"""Judging new readings by summaries of the stored history."""

from __future__ import annotations

import datetime as dt

from stationlake.plans import history, lookback
from stationlake.sources import store


def test_numbers_of_the_history_are_not_sorted(spark, tmp_path):
    root = str(tmp_path / "store")
    store.create_store(spark, root)
    newest = history.newest_numbers(spark, root, lookback.JUDGED)
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_every_value_finds_its_place_among_the_steps(spark, tmp_path):
    day = dt.datetime(2024, 1, 5)
    kind = "id_estacion long, slot_time timestamp_ntz, temperatura float, humedad float, intensidad_del_viento float"
    known = [(1, day + dt.timedelta(minutes=i), float(i), None, float(i % 2)) for i in range(1, 401)]
    lookback.add_history(spark.createDataFrame(known, kind), str(tmp_path / "summaries"))
    values = [float(i) for i in range(-1, 403)]
    asked = spark.createDataFrame(
        [(i, 1, day.replace(tzinfo=dt.timezone.utc), v, v, v) for i, v in enumerate(values)],
        "id long, id_estacion long, observed_at timestamp, temperatura float, humedad float, intensidad_del_viento float",
    )
    rows = lookback.judge(asked, spark.read.parquet(str(tmp_path / "summaries"))).orderBy("id").collect()
    assert len(rows) == len(values) and all(r["n_history"] == 400 and r["humedad_share"] is None for r in rows)
    for row, value in zip(rows, values):
        below, up_to = (min(max(n, 0), 400) / 400 for n in (value - 1, value))
        assert below - 0.01 <= row["temperatura_share"] <= up_to + 0.01
        calm, windy = (sum(w < value for w in (0, 1)) / 2, sum(w <= value for w in (0, 1)) / 2)
        assert calm - 0.01 <= row["viento_share"] <= windy + 0.01
