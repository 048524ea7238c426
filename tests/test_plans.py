"""Plan shapes that matter at scale: pushed filters, map-side top-1, no Python in the hot path."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.operators.keys import sequence
from stationlake.plans import feed_queries, ingest, queries
from stationlake.sources import feed
from support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def _final_plan(spark, df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_latest_reading_is_a_group_limited_window(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = _plan(queries.current_conditions(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p


def test_station_day_filters_reach_the_scan(spark):
    df = queries.station_day_report(spark, data_dir("sf0.01"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fk_estacion), IsNotNull(fk_fecha), EqualTo(fk_estacion,1356), EqualTo(fk_fecha,12)]" in p


def test_no_python_in_any_plan(spark):
    root = data_dir("sf0.01")
    for fn in (
        queries.current_conditions,
        queries.owned_slot_conditions,
        queries.reading_nest,
        feed_queries.json_field,
        feed_queries.wind_project,
        ingest.ingest_readings,
    ):
        p = _plan(fn(spark, root))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_scan_reads_only_needed_columns(spark):
    df = queries.null_defaults(spark, data_dir("sf0.01"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,direccion_del_viento:string,intensidad_del_viento:float>" in p


def test_sequence_does_not_depend_on_partitioning(spark):
    rows = [(f"p{i % 7}", i // 7, i % 7) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, pos long, k long")
    a = sequence(df.repartition(1), ["g"], "pos", block_rows=64).select("g", "pos", "seq")
    b = sequence(df.repartition(13), ["g"], "pos", block_rows=64).select("g", "pos", "seq")
    got_a = sorted(tuple(r) for r in a.collect())
    got_b = sorted(tuple(r) for r in b.collect())
    assert got_a == got_b
    want = sorted((g, pos) for g, pos, _ in rows)
    assert [(g, p, s) for g, p, s in sorted(got_a, key=lambda r: r[2])] == [
        (g, p, i + 1) for i, (g, p) in enumerate(want)
    ]


def test_sequence_restarts_per_partition_group_with_a_hot_group(spark):
    # One group holds most rows; numbering must still be dense within each group.
    rows = [(0 if i % 10 else 1, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp long, id long")
    r = sequence(df, [], "id", out_col="rn", partition_cols=["grp"], block_rows=50)
    for grp in (0, 1):
        got = [x[0] for x in r.where(f"grp = {grp}").orderBy("id").select("rn").collect()]
        assert got == list(range(1, len(got) + 1))


def test_sequence_with_a_coarse_key_equals_one_level(spark):
    rows = [(f"p{i % 11}", i // 11, (i % 11) // 3) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, pos long, day long")
    from pyspark.sql import functions as F

    one = sequence(df, ["day", "g"], "pos", block_rows=32).select("g", "pos", "seq")
    two = sequence(df, ["day", "g"], "pos", block_rows=32, coarse=F.col("day")).select("g", "pos", "seq")
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in two.collect())


def _max_before_brute(rows):
    out = {}
    for g, t, v, key in rows:
        earlier = [v2 for g2, t2, v2, _ in rows if g2 == g and t2 < t and v2 is not None]
        out[key] = max(earlier) if earlier else None
    return out


def test_max_before_equals_brute_force_across_blocks(spark):
    from stationlake.operators.frontier import max_before

    # A hot group with many ties in order, a small group, a NULL group and NULL values.
    rows = []
    for i in range(1500):
        rows.append(("hot" if i % 3 else "cold", i // 4, (i * 7919) % 1000, i))
    rows += [(None, 5, 3, 5000), (None, 5, 9, 5001), (None, 6, None, 5002), (None, 7, 1, 5003), ("cold", 2, None, 5004)]
    df = spark.createDataFrame(rows, "g string, t long, v long, key long")
    want = _max_before_brute(rows)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = {r["key"]: r["m"] for r in max_before(df, ["g"], "t", "v", "m").select("key", "m").collect()}
            assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_late_landing_report_blocks_are_small(spark):
    df = feed_queries.late_landing_report(spark, data_dir("sf0.01"))
    p = _final_plan(spark, df)
    # The per-block maxima are a small broadcast table, and the row window
    # is partitioned by block as well as feed, so no task holds a whole feed.
    assert "BroadcastHashJoin" in p
    assert re.search(r"Window \[max\(fetched_at#\d+\) windowspecdefinition\(feed#\d+, _blk#\d+,", p)


def test_fact_batch_writes_few_files_per_day(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from stationlake.sources import store

    cols = [f for f in store.TABLES["temperatura"].fields]
    rows = spark.range(0, 4000, 1, 16).select(
        *[
            (F.col("id") + 1).cast(f.dataType).alias(f.name)
            if f.name == "id"
            else (F.col("id") % 4 + 1).cast(f.dataType).alias(f.name)
            if f.name == "fk_fecha"
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in cols
        ]
    )
    store.write_fact_batch(rows, scratch, "temperatura", "b1")
    days = {}
    for folder, _, files in os.walk(store.table_path(scratch, "temperatura")):
        parts = [f for f in files if f.endswith(".parquet")]
        if parts:
            days[os.path.basename(os.path.dirname(folder))] = len(parts)
    assert sorted(days) == [f"fk_fecha={d}" for d in (1, 2, 3, 4)]
    assert all(n == 1 for n in days.values())
    back = spark.read.parquet(store.table_path(scratch, "temperatura"))
    assert back.count() == 4000


def test_daily_summary_shuffles_once(spark):
    df = queries.station_daily_summary(spark, data_dir("sf0.01"))
    p = _final_plan(spark, df)
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    assert "BroadcastHashJoin" in p


def test_day_coverage_expands_no_rows(spark):
    # Two distinct counts over raw rows would plan as an Expand copying every reading.
    df = queries.station_day_coverage(spark, data_dir("sf0.01"))
    p = _final_plan(spark, df)
    assert "Expand" not in p


def _feed(spark):
    """Two polls with one feature each, the first delivered twice."""
    at = datetime(2024, 3, 29, 12, tzinfo=timezone.utc)
    polls = [(name, "lecturas", at, at, 200, 1, True) for name in ("a", "b")]
    features = [(name, 0, ["-70.5", "-33.5"], '{"CodigoNacional": 1, "momento": "x"}') for name in ("a", "a", "b")]
    return spark.createDataFrame(polls, schemas.FEED_POLLS), spark.createDataFrame(features, schemas.FEED_FEATURES)


def test_landing_some_polls_moves_only_their_features_and_once(spark):
    polls, features = _feed(spark)
    landed = feed.land_documents(polls.where("poll_name = 'a'"), features)
    (document,) = landed.collect()
    assert [f["feature_pos"] for f in document["features"]] == [0]
    plan = landed._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and plan.count("Aggregate") == 1


def test_only_rejected_features_keep_their_raw_text(spark):
    polls, features = _feed(spark)
    good = features.where("poll_name = 'b'").withColumn("properties", F.lit('{"CodigoNacional": 1, "momento": "2024-03-29T12:00:00Z"}'))
    stored = [spark.createDataFrame([], schemas.STORE[n]) for n in ("fecha", "momentos")]
    station = spark.range(1).select(*(F.lit(1 if f.name in ("id_estacion", "codigo_nacional") else None).cast(f.dataType).alias(f.name) for f in schemas.STORE["estacion"].fields))
    tops = {"vientos": 0, "humedad": 0, "temperatura": 0}
    plan = ingest.plan_ingest(polls, features.where("poll_name = 'a'").unionByName(good), *stored, station, tops)
    found = {r["poll_name"]: (r["reason"], r["properties"]) for r in plan.validated.collect()}
    assert found == {"a": ("bad_momento", '{"CodigoNacional": 1, "momento": "x"}'), "b": (None, None)}
