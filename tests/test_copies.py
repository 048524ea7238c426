"""Queries whose answers copies of a feature cannot change do not shuffle the features' text to find them."""

from __future__ import annotations

import golden
from stationlake import schemas
from stationlake.plans import monitoring
from stationlake.plans.fire_weather import Limits
from stationlake.sources import store
from stationlake.streaming import alerts


def steps(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_alerts_do_not_look_for_copies(spark, monkeypatch):
    monkeypatch.setattr(alerts, "materialize", lambda df, label: df)
    docs, estacion = (spark.createDataFrame([], s) for s in (schemas.POLL_DOCUMENT, schemas.STORE["estacion"]))
    assert "Distinct" not in steps(alerts.first_alarms(docs, estacion, Limits(), 2))


def test_silence_does_not_look_for_copies(spark, scratch):
    golden.write_feed(spark, scratch)
    store.reset_store(spark, scratch)
    assert "Distinct" not in steps(monitoring.station_silence(spark, scratch))
