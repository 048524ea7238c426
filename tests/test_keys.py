"""Numbering rows in order without moving them more than needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationlake.operators import keys


def test_numbering_moves_rows_once(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = spark.range(1000).select((F.col("id") % 7).alias("k"), "id", F.lit("text").alias("carried"))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        numbered = keys.sequence(rows, [], "id", partition_cols=["k"])
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert numbered.where("k = 3 and id = 10").first()["seq"] == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(_key" in line]
    assert len(moved) == 2  # the rows and the blocks' offsets, each once


def test_copies_fall_away_and_only_counted_rows_are_numbered(spark):
    rows = spark.createDataFrame([("a", p, p != 2) for p in (3, 1, 2, 3, 1)] + [("b", 3, True)], "k string, p long, good boolean")
    found = keys.first_copies(rows, "k", "p", F.col("good"), "nth").where("good").select("k", "p", "nth")
    assert sorted(map(tuple, found.collect())) == [("a", 1, 1), ("a", 3, 2), ("b", 3, 1)]
