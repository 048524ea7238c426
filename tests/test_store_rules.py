"""Rules that keep a store whole, and value rules on odd spellings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.functions import json as J
from stationlake.functions import time as clock
from stationlake.plans import ingest, queries, stations
from stationlake.sources import store
from support import data_dir


def test_a_plain_export_takes_no_batches(spark):
    export = data_dir("sf0.001")
    with pytest.raises(ValueError, match="plain export"):
        ingest.ingest(spark, export, export, "feed")


def test_import_keeps_every_row_and_only_fills_a_new_store(spark, scratch):
    export, root = data_dir("sf0.001"), f"{scratch}/store"
    store.import_store(spark, export, root)
    for name in schemas.STORE:
        before, after = (store.read_table(spark, r, name) for r in (export, root))
        assert before.count() == after.count() and before.exceptAll(after).isEmpty()
    with pytest.raises(ValueError, match="already has a table"):
        store.import_store(spark, export, root)


def test_ids_continue_without_a_mark_of_another_batch(spark, scratch):
    root = f"{scratch}/store"
    store.import_store(spark, data_dir("sf0.001"), root)
    highest = {n: store.max_id(store.read_table(spark, root, n), "id") for n in store.FACT_TABLES}
    store.record_max_ids(spark, root, "feed", {n: 10**6 for n in store.FACT_TABLES})
    assert store.stored_max_ids(spark, root, exclude_batch="feed") == highest
    assert set(store.stored_max_ids(spark, root).values()) == {10**6}


def test_a_repeated_station_load_adds_nothing(spark, scratch):
    root = f"{scratch}/store"
    store.import_store(spark, data_dir("sf0.001"), root)
    tables = ("estacion", "ubicacion_estacion", "jurisdiccion_estacion", store.STATION_REJECTS_TABLE)
    sizes = []
    for _ in range(2):
        stations.load_into(spark, data_dir("sf0.001"), root, skip_existing=True)
        sizes.append([spark.read.parquet(store.table_path(root, t)).count() for t in tables])
    assert sizes[0] == sizes[1]


def test_a_reset_store_loads_the_same_stations_again(spark, scratch):
    root = f"{scratch}/store"
    store.import_store(spark, data_dir("sf0.001"), root)
    store.reset_store(spark, root)
    loads = []
    for _ in range(2):
        loads.append(sorted(map(tuple, stations.load_into(spark, data_dir("sf0.001"), root, skip_existing=True).collect()), key=str))
        store.reset_store(spark, root)
    assert loads[0] and loads[0] == loads[1]


@pytest.mark.parametrize(
    "text, direction",
    [
        ('{"a":225}', "225"), ('\n{"a":1e7}', "10000000"), ('{"a":-0e0}', "0"), ('{"a":12.50}', "12.5"),
        ('{"a":1} junk', None), ('{"a":1}{"a"', None), ('{"a":1},{"a":2}', None), ('[{"a":1}]', None), ('{"a":1', None),
        ('{"a":1}]', None), ('{"a":1}] junk', None), ('{"a":1}}', None), ('{"a":1}} junk', None), ('{"a":[1]}', None),
    ],
)
def test_only_a_single_whole_object_has_properties(spark, text, direction):
    value = J.prop(J.parse_properties("text"), "a")
    row = spark.createDataFrame([(text,)], "text string").select(J.direction(value, keep_zero=True)).first()
    assert row[0] == direction


def test_a_number_ends_with_its_last_digit(spark):
    value = J.prop(J.parse_properties("text"), "a")
    rows = spark.createDataFrame([('{"a":"12.5\\n"}',), ('{"a":"7\\n"}',), ('{"a":"7"}',)], "text string")
    assert [tuple(r) for r in rows.select(J.measurement(value), J.integer(value)).collect()] == [(None, None)] * 2 + [(7.0, 7)]


def test_times_do_not_depend_on_the_session_zone(spark):
    """Santiago set its clocks back at 03:00 UTC on 2024-04-07."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
        at = clock.parse_instant(F.col("t"))
        rows = spark.createDataFrame([("2024-04-07 02:30:00",), ("2024-04-07 03:30:00",)], "t string")
        got = rows.select(clock.time_of_day(at), clock.time_of_day(at, "America/Santiago"), clock.utc_date(at)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = dt.date(2024, 4, 7)
    assert [tuple(r) for r in got] == [("02:30:00", "23:30:00", day), ("03:30:00", "23:30:00", day)]


def test_names_in_spanish_and_in_code_point_order(spark):
    names = ["Zeta", "Ñuble", None, "Nuevo", "Ángel", "Osorno", "Nuevo"]
    frame = spark.createDataFrame(list(enumerate(names)), "id_estacion long, nombre_estacion string")

    def order(collation: str | None) -> list:
        return [r["id_estacion"] for r in queries.by_name(frame, collation).orderBy("pos").collect()]

    assert order("es") == [4, 3, 6, 1, 5, 0, 2]
    assert order(None) == [3, 6, 5, 0, 4, 1, 2]


def test_hand_written_sql_over_the_store(spark):
    folder = data_dir("sf0.001")
    store.register_views(spark, folder)
    found = spark.sql(
        "SELECT count(*) FROM Vientos JOIN ESTACION ON fk_estacion = id_estacion WHERE fk_fecha = 12 AND id_estacion = 1356"
    ).first()[0]
    wind = store.read_table(spark, folder, "vientos").where("fk_fecha = 12 AND fk_estacion = 1356")
    assert found == wind.count() > 0
