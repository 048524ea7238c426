"""End to end on the hand-built feed: station load, reading ingest, then the published queries."""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from stationlake.plans import audits, ingest, queries, stations
from stationlake.sources import store
from support import spark_rows


@pytest.fixture(scope="module")
def golden_store(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))
    feed_root, store_root = f"{base}/feed", f"{base}/store"
    golden.write_feed(spark, feed_root)
    store.reset_store(spark, store_root)
    stations.load_into(spark, feed_root, store_root)
    plan = ingest.ingest(spark, feed_root, store_root, "b1")
    rejects = spark_rows(plan.rejects.select("reason"))
    return feed_root, store_root, rejects


def test_stations_get_ids_in_arrival_order(spark, golden_store):
    _, root, _ = golden_store
    rows = spark_rows(store.read_table(spark, root, "estacion").orderBy("id_estacion"))
    assert [(r[0], r[3], r[4]) for r in rows] == [(i + 1, s[0], s[1]) for i, s in enumerate(golden.STATIONS)]
    assert store.read_table(spark, root, "jurisdiccion_estacion").count() == 5


def test_days_slots_and_readings(spark, golden_store):
    _, root, rejects = golden_store
    days = spark_rows(store.read_table(spark, root, "fecha").orderBy("id_fecha"))
    assert days == [(1, dt.datetime(2024, 1, 10)), (2, dt.datetime(2024, 1, 11))]
    slots = spark_rows(store.read_table(spark, root, "momentos").orderBy("id_momento"))
    assert slots == [
        (1, 1, 1, "15:00:00"),
        (2, 3, 1, "15:15:00"),
        (3, 3, 1, "14:45:00"),
        (4, 1, 2, "23:45:00"),
        (5, 1, 2, "09:00:00"),
    ]
    assert store.read_table(spark, root, "vientos").count() == 8
    assert rejects == [("unknown_station",)]


def test_current_conditions(spark, golden_store):
    _, root, _ = golden_store
    rows = spark_rows(queries.current_conditions(spark, root).drop("latitud", "longitud"))
    assert rows == [
        (2, "Arenal", "", 0.0, 0.0, 0.0),
        (3, "Bosque", "170", 20.0, 25.0, 28.0),
        (1, "Cerro Alto", "90", 5.0, 0.0, 12.0),
        (4, "Duna", "", 0.0, 0.0, 0.0),
        (5, "Estero", "NE", 2.0, 80.0, 9.0),
    ]


@pytest.mark.parametrize(
    "station,day,limit,hum,temp",
    [
        (3, 1, 5, [("14:45:00", 25.0), ("15:15:00", 20.0)], [("14:45:00", 28.0), ("15:15:00", 30.0)]),
        (1, 1, 1, [("15:00:00", 38.0)], [("15:00:00", 22.0)]),
        (2, 1, 5, [("15:00:00", 0.0)], [("15:00:00", None)]),
        (4, 1, 5, [], []),
        (1, 1, 0, [], []),
    ],
)
def test_recent_readings(spark, golden_store, station, day, limit, hum, temp):
    _, root, _ = golden_store
    h, t, m = (store.read_table(spark, root, n) for n in ("humedad", "temperatura", "momentos"))
    (row,) = spark_rows(queries.recent_readings_of(h, t, m, station, day, limit))
    assert [(e[0], e[1]) for e in row[0]] == hum
    assert [(e[0], e[1]) for e in row[1]] == temp


def test_recent_readings_rejects_negative_limit(spark, golden_store):
    _, root, _ = golden_store
    h, t, m = (store.read_table(spark, root, n) for n in ("humedad", "temperatura", "momentos"))
    with pytest.raises(ValueError):
        queries.recent_readings_of(h, t, m, 1, 1, -1)


def test_owned_slot_conditions(spark, golden_store):
    _, root, _ = golden_store
    rows = spark_rows(queries.owned_slot_conditions(spark, root).drop("latitud", "longitud"))
    assert rows == [
        ("Arenal", None, None, None),
        ("Bosque", "180", 20.0, 30.0),
        ("Cerro Alto", None, 70.0, -1.5),
        ("Duna", None, None, None),
        ("Estero", None, None, None),
    ]


def test_station_day_report_is_the_full_product(spark, golden_store):
    _, root, _ = golden_store
    t, h, w, f, e, j = (
        store.read_table(spark, root, n)
        for n in ("temperatura", "humedad", "vientos", "fecha", "estacion", "jurisdiccion_estacion")
    )
    rows = spark_rows(queries.station_day_report_of(t, h, w, f, e, j, 1, 1))
    assert len(rows) == 8
    assert {r[0] for r in rows} == {21.5, 22.0}
    assert {r[1] for r in rows} == {40.0, 38.0}
    assert {(r[2], r[3]) for r in rows} == {("225", 12.0), ("230", 14.0)}
    assert {(r[4], r[5], r[6]) for r in rows} == {(dt.datetime(2024, 1, 10), "Norte", "Uno")}
    assert spark_rows(queries.station_day_report_of(t, h, w, f, e, j, 4, 1)) == []


def test_replaying_a_batch_adds_nothing(spark, tmp_path):
    base = str(tmp_path)
    feed_root, store_root = f"{base}/feed", f"{base}/store"
    golden.write_feed(spark, feed_root)
    store.reset_store(spark, store_root)
    stations.load_into(spark, feed_root, store_root)
    ingest.ingest(spark, feed_root, store_root, "b1")
    first = {n: sorted(spark_rows(store.read_table(spark, store_root, n))) for n in ("fecha", "momentos", "vientos")}
    ingest.ingest(spark, feed_root, store_root, "b1")
    again = {n: sorted(spark_rows(store.read_table(spark, store_root, n))) for n in ("fecha", "momentos", "vientos")}
    assert again == first


def test_loading_stations_twice_duplicates_unless_skipped(spark, tmp_path):
    base = str(tmp_path)
    feed_root, store_root = f"{base}/feed", f"{base}/store"
    golden.write_feed(spark, feed_root)
    store.reset_store(spark, store_root)
    stations.load_into(spark, feed_root, store_root)
    stations.load_into(spark, feed_root, store_root, skip_existing=True)
    assert store.read_table(spark, store_root, "estacion").count() == 5
    stations.load_into(spark, feed_root, store_root)
    assert store.read_table(spark, store_root, "estacion").count() == 10
    dup = spark_rows(audits.station_code_duplicates(spark, store_root).orderBy("codigo_nacional"))
    assert dup[0] == (101, 2, (1, 6), 1)
    # Readings still resolve to the lowest id of each code.
    ingest.ingest(spark, feed_root, store_root, "b1")
    ids = {r[0] for r in spark_rows(store.read_table(spark, store_root, "vientos").select("fk_estacion"))}
    assert ids <= {1, 2, 3, 4, 5}
    assert store.read_table(spark, store_root, "vientos").count() == 8


def test_delete_stations_respects_readings(spark, golden_store, tmp_path):
    _, root, _ = golden_store
    copy = str(tmp_path / "store")
    for name in store.TABLES:
        if name == store.READINGS_TABLE:
            continue
        store.import_table(store.read_table(spark, root, name), copy, name)
    req = spark.createDataFrame([(4,), (1,)], "id_estacion long")
    report = sorted(spark_rows(audits.delete_stations(spark, copy, req)))
    assert report[0][:3] == (1, "blocked", 0)
    assert report[0][3] > 0
    assert report[1] == (4, "deleted", 0, 0)
    left = {r[0] for r in spark_rows(store.read_table(spark, copy, "estacion"))}
    assert left == {1, 2, 3, 5}


def test_reset_empties_and_restarts_ids(spark, tmp_path):
    base = str(tmp_path)
    feed_root, store_root = f"{base}/feed", f"{base}/store"
    golden.write_feed(spark, feed_root)
    store.reset_store(spark, store_root)
    stations.load_into(spark, feed_root, store_root)
    store.reset_store(spark, store_root)
    for name in ("estacion", "vientos", "fecha"):
        assert store.read_table(spark, store_root, name).count() == 0
    stations.load_into(spark, feed_root, store_root)
    ids = sorted(r[0] for r in spark_rows(store.read_table(spark, store_root, "estacion")))
    assert ids == [1, 2, 3, 4, 5]
