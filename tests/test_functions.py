"""Value rules on hand-built rows, odd spellings included. All values are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake.functions import coords as C
from stationlake.functions import json as J
from stationlake.functions import time as TM
from stationlake.session import prepare


def _one(spark, text: str, expr):
    df = spark.createDataFrame([(text,)], "p string")
    return df.select(expr(F.col("p"))).first()[0]


def _measure(p):
    x = J.prop(J.parse_properties(p), "a")
    return J.measurement(x)


@pytest.mark.parametrize(
    "raw,want",
    [
        ('{"a":0}', None),
        ('{"a":0.0}', None),
        ('{"a":-0.0}', None),
        ('{"a":0e0}', None),
        ('{"a":""}', None),
        ('{"a":false}', None),
        ('{"a":null}', None),
        ("{}", None),
        ('{"a":"0"}', 0.0),
        ('{"a":"1.5"}', 1.5),
        ('{"a":-1.5}', -1.5),
        ('{"a":21.3}', 21.299999237060547),
        ('{"a":"x"}', None),
        ('{"a":"12,5"}', None),
        ('{"a":true}', None),
    ],
)
def test_falsy_rule_and_cast(spark, raw, want):
    got = _one(spark, raw, _measure)
    assert got == want


def test_keep_zero_keeps_numeric_zero_only(spark):
    def keep(p):
        return J.measurement(J.prop(J.parse_properties(p), "a"), keep_zero=True)

    assert _one(spark, '{"a":-0.0}', keep) == 0.0
    assert _one(spark, '{"a":""}', keep) is None
    assert _one(spark, '{"a":false}', keep) is None


@pytest.mark.parametrize("raw", ['{"a":"x"}', '{"a":true}', '{"a":"12,5"}', '{"a":"N/D"}'])
def test_cast_failures_are_reported(spark, raw):
    assert _one(spark, raw, lambda p: J.cast_failed(J.prop(J.parse_properties(p), "a"))) is True


@pytest.mark.parametrize(
    "raw,want",
    [('{"a":225}', "225"), ('{"a":"NE"}', "NE"), ('{"a":""}', None), ('{"a":0}', None), ('{"a":"0"}', "0")],
)
def test_direction_text(spark, raw, want):
    assert _one(spark, raw, lambda p: J.direction(J.prop(J.parse_properties(p), "a"))) == want


def test_properties_must_be_an_object(spark):
    # Made-up cut-off text, as a truncated document leaves it.
    for raw in ['{"a":', "[1,2]", "7", None]:
        assert _one(spark, raw, lambda p: J.parse_properties(p).isNull()) is True


def test_keys_are_case_sensitive_and_last_repeat_wins(spark):
    from stationlake.session import prepare

    prepare(spark)
    assert _one(spark, '{"A":5}', lambda p: J.integer(J.prop(J.parse_properties(p), "a"))) is None
    assert _one(spark, '{"a":1,"a":2}', lambda p: J.integer(J.prop(J.parse_properties(p), "a"))) == 2


def test_json_text_as_sent(spark):
    def text(p):
        return J.json_text(p, J.parse_properties(p), "a")

    assert _one(spark, '{"a":100007}', text) == "100007"
    assert _one(spark, '{"a":"100007"}', text) == '"100007"'
    assert _one(spark, '{"a":null}', text) == "null"
    assert _one(spark, '{"a":-0.0}', text) == "-0.0"
    assert _one(spark, "{}", text) is None


@pytest.mark.parametrize(
    "raw,tz,want",
    [
        ("2024-01-15 15:00:00", "America/Santiago", "12:00:00"),
        ("2024-07-15 15:00:00", "America/Santiago", "11:00:00"),
        ("2024-01-15 03:15:00", "America/Santiago", "00:15:00"),
        ("2024-01-15T15:00:00-03:00", "UTC", "18:00:00"),
        ("2024-01-15T00:00:00.999Z", "UTC", "00:00:00"),
        ("2024-02-30 12:00:00", "UTC", None),
        ("sin dato", "UTC", None),
    ],
)
def test_time_of_day_in_zone(spark, raw, tz, want):
    assert _one(spark, raw, lambda p: TM.time_of_day(TM.parse_instant(p), tz)) == want


def test_parse_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        v = _one(spark, "2024-03-29 12:00:00", lambda p: F.unix_seconds(TM.parse_instant(p)))
        d = _one(spark, "2024-03-29 23:30:00", lambda p: TM.utc_date(TM.parse_instant(p)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert v == int(dt.datetime(2024, 3, 29, 12, tzinfo=dt.timezone.utc).timestamp())
    assert d == dt.date(2024, 3, 29)


def test_coordinates(spark):
    df = spark.createDataFrame(
        [(["-72.5"],), ([],), (None,), (["", "-36.75"],), (["x", "1"],), (["-72.5", "-36.75", "9"],)],
        "c array<string>",
    )
    rows = [tuple(r) for r in df.select(C.longitude(F.col("c")), C.latitude(F.col("c"))).collect()]
    assert rows == [(-72.5, None), (None, None), (None, None), (None, -36.75), (None, 1.0), (-72.5, -36.75)]


def test_values_read_at_once_follow_the_same_rules(spark):
    # Values made up for the test: each way a property may be written, in turn under every key.
    written = ["0", "-0.0", "1e-400", "7.30", "2.25e2", "1e40", "225", '""', '"0"', '"+5"', '"x"', "null", "true", "[1]", "01", "NaN", '"\\ud800"']
    texts = [f'{{"a":{v}}}' for v in written] + ['{"a":1,"a":2}', '{"a":1}]', '{"a":1', "[1]", "", None, ' {"b":1} ', '{"A":1}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, p string")
    prepare(spark)
    for keep_zero in (False, True):
        one = J.with_properties(df, ["a"], "p")
        x, t, s = J.cols_of("a")
        expected = one.select("i", F.col("_v").isNotNull(), J.measurement(x, t, s, keep_zero), F.coalesce(J.cast_failed(x, t, s), F.lit(False)), J.direction(x, t, s, keep_zero))
        many = J.with_values(df, ["a"], ["a"], keep_zero, "p")
        found = many.select("i", "_ok", F.col("_n_a").try_cast("float"), "_failed", J.direction(*J.values_of("a"), keep_zero))
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, expected.collect())))
