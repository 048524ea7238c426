"""Reading features: typed measurements, station lookup and validation.

Every step is a column expression or a join against a dimension, so the
feature table streams through once; nothing here shuffles the features
except the optional deduplication upstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import json as J
from ..functions.time import parse_instant, time_of_day

CODE_KEY = "CodigoNacional"
MOMENT_KEY = "momento"
TEXT_KEYS = [CODE_KEY, MOMENT_KEY, schemas.DIRECTION_KEY]
NUMBER_KEYS = [k for k, _ in schemas.MEASUREMENT_FIELDS if k != schemas.DIRECTION_KEY]

# Reject reasons, in the order they are tested; a feature gets the first.
BAD_JSON = "bad_json"
UNKNOWN_STATION = "unknown_station"
BAD_MOMENTO = "bad_momento"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"


def parse_readings(features: DataFrame, keep_zero: bool = False, local_tz: str = "UTC") -> DataFrame:
    """Type a reading feature's properties.

    Adds ``codigo_nacional`` (integer or quoted integer), ``observed_at``
    (the instant of ``momento``), ``momento`` (its time of day in
    ``local_tz``, the slot text), the thirteen measurement columns after the
    falsy rule and casts, ``props_ok`` and ``bad_value``. Helper columns
    start with an underscore; :func:`drop_helpers` removes them.
    """
    df = J.with_values(features, TEXT_KEYS, NUMBER_KEYS, keep_zero)
    cx, ct, cs = J.values_of(CODE_KEY)
    mx, mt, ms = J.values_of(MOMENT_KEY)
    observed = F.when(mt == "STRING", parse_instant(ms))
    out = [
        F.col("_ok").alias("props_ok"),
        J.integer(cx, ct, cs).alias("codigo_nacional"),
        observed.alias("observed_at"),
    ]
    direction = J.values_of(schemas.DIRECTION_KEY)
    for key, col in schemas.MEASUREMENT_FIELDS:
        known = J.direction(*direction, keep_zero) if key == schemas.DIRECTION_KEY else F.col(f"_n_{key}").try_cast("float")
        out.append(known.alias(col))
    out.append((F.col("_failed") | F.coalesce(J.direction_invalid(*direction), F.lit(False))).alias("bad_value"))
    df = df.select("*", *out)
    return df.withColumn("momento", time_of_day(F.col("observed_at"), local_tz))


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def station_codes(estacion: DataFrame) -> DataFrame:
    """One station id per national code: the lowest id, so a code loaded twice never doubles a reading."""
    return (
        estacion.where(F.col("codigo_nacional").isNotNull())
        .groupBy("codigo_nacional")
        .agg(F.min("id_estacion").alias("fk_estacion"))
    )


def lookup_stations(parsed: DataFrame, estacion: DataFrame) -> DataFrame:
    """Add ``fk_estacion``; NULL when the code is unusable or unknown.

    The code table has one row per station code, a dimension; the planner
    broadcasts it while small, and adaptive execution splits a hot code on
    the feature side if it ever has to shuffle.
    """
    return parsed.join(station_codes(estacion), "codigo_nacional", "left")


def reject_reason(df: DataFrame) -> F.Column:
    """The first reason that applies, NULL for a valid feature."""
    return (
        F.when(~F.col("props_ok"), F.lit(BAD_JSON))
        .when(F.col("fk_estacion").isNull(), F.lit(UNKNOWN_STATION))
        .when(F.col("observed_at").isNull(), F.lit(BAD_MOMENTO))
        .when(F.col("bad_value"), F.lit(BAD_VALUE))
        .when(F.length("direccion_del_viento") > schemas.MAX_TEXT, F.lit(TOO_LONG))
    )


def validate(parsed_with_station: DataFrame) -> DataFrame:
    """Add ``reason``; valid features have NULL."""
    return parsed_with_station.withColumn("reason", reject_reason(parsed_with_station))


def project_family(parsed: DataFrame, fields) -> DataFrame:
    return parsed.select("poll_name", "feature_pos", *[c for _, c in fields])


def unknown_codes(features: DataFrame, estacion: DataFrame) -> DataFrame:
    """Features whose properties are an object but whose code matches no station.

    ``codigo_raw`` is the code's JSON text as sent, NULL when absent.
    """
    df = features.withColumn("_v", J.parse_properties("properties")).select(
        "poll_name",
        "feature_pos",
        F.col("_v").isNotNull().alias("_object"),
        J.json_text(F.col("properties"), F.col("_v"), CODE_KEY).alias("codigo_raw"),
        J.integer(J.prop(F.col("_v"), CODE_KEY)).alias("codigo_nacional"),
    )
    unknown = df.join(station_codes(estacion), "codigo_nacional", "left_anti")
    return unknown.where("_object").select("poll_name", "feature_pos", "codigo_raw")
