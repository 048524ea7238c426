"""Questions over the landed feed itself: scans, projections and value rules.

All of these are narrow column work over the feature table (plus the small
poll log and station codes), deduplicated once on the feature key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import coords as C
from ..functions import json as J
from ..functions import time as TM
from ..operators import frontier, keys, readings
from ..session import prepare
from ..sources import feed, store

# The zone the original ingest host most likely ran in.
LIKELY_HOST_TZ = "America/Santiago"


def _feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return feed.read_polls(spark, root), feed.read_features(spark, root)


def feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """One record per poll with its features in document order."""
    return feed.scan_polls(*_feed(spark, root))


def feature_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct feature with its poll's feed, fetch time and status."""
    return feed.explode_features(*_feed(spark, root))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense arrival numbers for every feature of a logged poll, by (fetched_at, poll_name, feature_pos)."""
    polls, feats = _feed(spark, root)
    f = feed.distinct_features(feats).join(polls.select("poll_name", "fetched_at"), "poll_name", "inner")
    seq = keys.sequence(f, ["fetched_at", "poll_name"], "feature_pos", coarse=TM.utc_date(F.col("fetched_at")))
    return seq.select("poll_name", "feature_pos", "seq")


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Polls that landed after a poll of the same feed that was fetched later.

    The stream ingest numbers readings in landing order, so a poll that is
    overtaken in transit gets higher ids than newer data and can shadow it
    as "latest". For each such poll: the newest fetch time of its feed that
    had already landed (``frontier_fetched_at``), how far behind that it was
    (``behind_seconds``) and how long it took to land
    (``landing_delay_seconds``). Ties in landing time do not count as
    earlier.
    """
    polls, _ = _feed(spark, root)
    p = polls.select(
        "feed", "poll_name", "fetched_at", "landed_at", "http_status",
        F.unix_micros("landed_at").alias("_landed_us"),
    )
    p = frontier.max_before(p, ["feed"], "_landed_us", "fetched_at", "frontier_fetched_at")

    def seconds(later: str, earlier: str) -> F.Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

    return p.where(F.col("frontier_fetched_at") > F.col("fetched_at")).select(
        "feed", "poll_name", "fetched_at", "landed_at", "http_status", "frontier_fetched_at",
        seconds("frontier_fetched_at", "fetched_at").alias("behind_seconds"),
        seconds("landed_at", "fetched_at").alias("landing_delay_seconds"),
    )


# Station-load projections -------------------------------------------------

STATION_KEYS = ["CodigoNacional", "nombreEstacion", "altura", "provincia", "comuna", "region", "NumeroRegion"]


def station_attributes(features: DataFrame) -> DataFrame:
    """Typed station attributes of station-load features, plus ``props_ok`` and ``invalid``.

    Station attributes are exempt from the falsy rule: 0 and '' are kept.
    ``invalid`` marks features the load rejects: properties not an object,
    a code, altitude or region number that is present but not an integer,
    a text over 50 characters, or a coordinate that is not a number.
    """
    df = J.with_properties(features, STATION_KEYS)
    cols = {k: J.cols_of(k) for k in STATION_KEYS}
    texts = {k: J.text(*cols[k]) for k in ["nombreEstacion", "provincia", "comuna", "region"]}
    too_long = F.lit(False)
    for t in texts.values():
        too_long = too_long | F.coalesce(F.length(t) > schemas.MAX_TEXT, F.lit(False))
    bad_int = F.lit(False)
    for k in ["CodigoNacional", "altura", "NumeroRegion"]:
        bad_int = bad_int | J.integer_invalid(*cols[k])
    bad_coord = C.coordinate_invalid(F.col("coordinates"), 0) | C.coordinate_invalid(F.col("coordinates"), 1)
    props_ok = F.col("_v").isNotNull()
    out = df.select(
        "*",
        props_ok.alias("props_ok"),
        (~props_ok | bad_int | too_long | F.coalesce(bad_coord, F.lit(False))).alias("invalid"),
        J.integer(*cols["CodigoNacional"]).alias("codigo_nacional"),
        texts["nombreEstacion"].alias("nombre_estacion"),
        C.latitude(F.col("coordinates")).alias("latitud"),
        C.longitude(F.col("coordinates")).alias("longitud"),
        J.integer(*cols["altura"]).alias("altura"),
        texts["provincia"].alias("provincia"),
        texts["comuna"].alias("comuna"),
        texts["region"].alias("region"),
        J.integer(*cols["NumeroRegion"]).alias("numero_region"),
    )
    return readings.drop_helpers(out)


def _station_feed(spark: SparkSession, root: str) -> DataFrame:
    return station_attributes(feed.station_features(*_feed(spark, root)))


def location_project(spark: SparkSession, root: str) -> DataFrame:
    return _station_feed(spark, root).select("poll_name", "feature_pos", "latitud", "longitud", "altura")


def jurisdiction_project(spark: SparkSession, root: str) -> DataFrame:
    return _station_feed(spark, root).select(
        "poll_name", "feature_pos", "provincia", "comuna", "region", "numero_region"
    )


def station_project(spark: SparkSession, root: str) -> DataFrame:
    return _station_feed(spark, root).select("poll_name", "feature_pos", "codigo_nacional", "nombre_estacion")


# Reading projections ------------------------------------------------------


def _parsed_readings(spark: SparkSession, root: str, keep_zero: bool = False) -> DataFrame:
    return readings.parse_readings(feed.reading_features(*_feed(spark, root)), keep_zero=keep_zero)


def wind_project(spark: SparkSession, root: str) -> DataFrame:
    p = _parsed_readings(spark, root)
    return p.select(
        "poll_name",
        "feature_pos",
        "direccion_del_viento",
        "intensidad_del_viento",
        "intensidad_viento_maximo_6h",
        "intensidad_viento_maximo_hoy",
        "intensidad_viento_maximo_manana",
    )


def humidity_project(spark: SparkSession, root: str) -> DataFrame:
    return readings.project_family(_parsed_readings(spark, root), schemas.HUMIDITY_FIELDS)


def temperature_project(spark: SparkSession, root: str) -> DataFrame:
    return readings.project_family(_parsed_readings(spark, root), schemas.TEMPERATURE_FIELDS)


def falsy_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Per reading feature: how many of the 13 measurements the falsy rule nulls, and how many it keeps."""
    keys_ = [k for k, _ in schemas.MEASUREMENT_FIELDS]
    df = J.with_properties(feed.reading_features(*_feed(spark, root)), keys_)
    n = sum(F.when(J.is_falsy(*J.cols_of(k)), 1).otherwise(0) for k in keys_)
    ok = F.col("_v").isNotNull()
    return df.select(
        "poll_name",
        "feature_pos",
        F.when(ok, n).cast("int").alias("n_nulled"),
        F.when(ok, F.lit(len(keys_)) - n).cast("int").alias("n_kept"),
    )


def column_cast(spark: SparkSession, root: str) -> DataFrame:
    """Per reading feature: temperature and humidity as floats, and how many kept numeric values failed to cast."""
    keys_ = schemas.NUMERIC_MEASUREMENT_KEYS
    df = J.with_properties(feed.reading_features(*_feed(spark, root)), keys_)
    failures = sum(F.when(J.cast_failed(*J.cols_of(k)), 1).otherwise(0) for k in keys_)
    return df.select(
        "poll_name",
        "feature_pos",
        J.measurement(*J.cols_of("temperatura")).alias("temperatura"),
        J.measurement(*J.cols_of("humedad")).alias("humedad"),
        failures.cast("int").alias("cast_failures"),
    )


# Value rules over every feature ---------------------------------------------


def _all_features(spark: SparkSession, root: str) -> DataFrame:
    _, feats = _feed(spark, root)
    return feed.distinct_features(feats)


def json_field(spark: SparkSession, root: str) -> DataFrame:
    """The JSON text of CodigoNacional, momento and temperatura as sent, per feature."""
    df = _all_features(spark, root).withColumn("_v", J.parse_properties("properties"))
    p, v = F.col("properties"), F.col("_v")
    return df.select(
        "poll_name",
        "feature_pos",
        J.json_text(p, v, "CodigoNacional").alias("codigo_json"),
        J.json_text(p, v, "momento").alias("momento_json"),
        J.json_text(p, v, "temperatura").alias("temperatura_json"),
    )


def coordinate_extract(spark: SparkSession, root: str) -> DataFrame:
    c = F.col("coordinates")
    return _all_features(spark, root).select(
        "poll_name", "feature_pos", C.longitude(c).alias("longitud"), C.latitude(c).alias("latitud")
    )


def _observed(df: DataFrame) -> DataFrame:
    df = J.with_properties(df, ["momento"])
    _, t, s = J.cols_of("momento")
    return df.withColumn("observed_at", F.when(t == "STRING", TM.parse_instant(s)))


def timestamp_parse(spark: SparkSession, root: str) -> DataFrame:
    return _observed(_all_features(spark, root)).select("poll_name", "feature_pos", "observed_at")


def timezone_shift(spark: SparkSession, root: str, local_tz: str = LIKELY_HOST_TZ) -> DataFrame:
    o = _observed(_all_features(spark, root))
    return o.select("poll_name", "feature_pos", TM.wall_clock(F.col("observed_at"), local_tz).alias("observed_local"))


def time_of_day(spark: SparkSession, root: str, local_tz: str = "UTC") -> DataFrame:
    o = _observed(_all_features(spark, root))
    return o.select("poll_name", "feature_pos", TM.time_of_day(F.col("observed_at"), local_tz).alias("momento"))


def utc_day(spark: SparkSession, root: str) -> DataFrame:
    """Each poll's UTC fetch date, and whether it equals the date of the newest stored day."""
    polls, _ = _feed(spark, root)
    fecha = store.read_table(spark, root, "fecha")
    top = fecha.orderBy(F.desc("id_fecha")).limit(1).select(F.to_date("momento").alias("d")).first()
    latest = F.lit(top["d"] if top is not None else None).cast("date")
    p = polls.select("poll_name", TM.utc_date(F.col("fetched_at")).alias("day"))
    return p.select("poll_name", "day", (F.col("day") == latest).alias("same_as_latest"))


# Station resolution ---------------------------------------------------------


def station_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Reading features with a known code and the one station id it resolves to."""
    polls, feats = _feed(spark, root)
    f = feed.reading_features(polls, feats).withColumn("_v", J.parse_properties("properties"))
    f = f.select("poll_name", "feature_pos", J.integer(J.prop(F.col("_v"), "CodigoNacional")).alias("codigo_nacional"))
    codes = readings.station_codes(store.read_table(spark, root, "estacion"))
    return f.join(codes, "codigo_nacional", "inner").select(
        "poll_name", "feature_pos", "codigo_nacional", F.col("fk_estacion").alias("id_estacion")
    )


def unknown_stations(spark: SparkSession, root: str) -> DataFrame:
    polls, feats = _feed(spark, root)
    return readings.unknown_codes(
        feed.reading_features(polls, feats), store.read_table(spark, root, "estacion")
    )


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Row count and NULL-first-column count of every store table, read with its declared types."""
    prepare(spark)
    parts = []
    for name, schema in schemas.STORE.items():
        first = schema.fields[0].name
        t = store.read_table(spark, root, name)
        parts.append(
            t.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(F.col(first).isNull(), 1)).alias("null_first_column"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_first_column")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
