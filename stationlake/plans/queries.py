"""The published questions over the store, as lazy DataFrames.

Each ``*_of`` function works on DataFrames; the function of the same name
without the suffix reads a store folder and takes the documented default
arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.defaults import number_default, text_default
from ..operators import joins, latest
from ..operators.keys import places, sequence
from ..session import prepare
from ..sources import store

# The station-day the original report was written for.
REPORT_STATION = 1356
REPORT_DAY = 12
RECENT_LIMIT = 3
TOP_K = 10

HUMIDITY_LIST = ["humedad", "humedad_6h", "humedad_minima_hoy", "humedad_minima_manana"]
TEMPERATURE_LIST = ["temperatura", "temperatura_6h", "temperatura_maxima_hoy", "temperatura_maxima_manana"]


def _store(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [store.read_table(spark, root, n) for n in names]


def name_order() -> list:
    """Station order: name in code-point order with NULL last, then id."""
    return [F.asc_nulls_last("nombre_estacion"), F.asc("id_estacion")]


# Current conditions -------------------------------------------------------


def current_conditions_of(
    estacion: DataFrame, ubicacion: DataFrame, vientos: DataFrame, humedad: DataFrame, temperatura: DataFrame
) -> DataFrame:
    """Every located station with its latest wind, humidity and temperature.

    Each family's latest row is chosen on its own (highest day, then slot,
    NULL above values, then id); a NULL in that row or no row at all becomes
    '' or 0, never an older value.
    """
    st = joins.located_stations(estacion, ubicacion).select(
        "id_estacion", "nombre_estacion", "latitud", "longitud"
    )
    w = latest.latest_per_station(vientos, ["direccion_del_viento", "intensidad_del_viento"]).drop("id")
    h = latest.latest_per_station(humedad, ["humedad"]).drop("id")
    t = latest.latest_per_station(temperatura, ["temperatura"]).drop("id")
    j = (
        st.join(w, st["id_estacion"] == w["fk_estacion"], "left").drop("fk_estacion")
        .join(h, st["id_estacion"] == h["fk_estacion"], "left").drop("fk_estacion")
        .join(t, st["id_estacion"] == t["fk_estacion"], "left").drop("fk_estacion")
    )
    return j.select(
        "id_estacion",
        "nombre_estacion",
        "latitud",
        "longitud",
        text_default("direccion_del_viento").alias("direccion_del_viento"),
        number_default("intensidad_del_viento").alias("intensidad_del_viento"),
        number_default("humedad").alias("humedad"),
        number_default("temperatura").alias("temperatura"),
    ).orderBy(*name_order())


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Every located station's current conditions, sorted by name."""
    return current_conditions_of(
        *_store(spark, root, "estacion", "ubicacion_estacion", "vientos", "humedad", "temperatura")
    )


def current_conditions_named(spark: SparkSession, root: str) -> DataFrame:
    """Current conditions without the station id, same rows and order."""
    cc = current_conditions(spark, root)
    return select_fields(cc, {c: c for c in cc.columns if c != "id_estacion"})


def select_fields(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Return only the requested fields, each under its requested name (a GraphQL-style selection)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in fields.items()])


def field_select(spark: SparkSession, root: str) -> DataFrame:
    """Station name and temperature (as ``temperature``) from the current conditions."""
    return select_fields(current_conditions(spark, root), {"nombre_estacion": "nombre_estacion", "temperatura": "temperature"})


# Recent readings ----------------------------------------------------------


def recent_readings_of(
    humedad: DataFrame, temperatura: DataFrame, momentos: DataFrame, id_estacion: int, id_fecha: int, limite: int
) -> DataFrame:
    """The newest ``limite`` humidity and temperature readings of a station-day, as two lists in one row.

    Readings are ordered by slot id, then id, both descending, and only
    those whose slot exists are listed. One row always comes back, with
    empty lists when nothing matches.
    """
    if limite is None or id_estacion is None or id_fecha is None:
        raise ValueError("id_estacion, id_fecha and limite are required")
    if limite < 0:
        raise ValueError("limite must not be negative")

    def newest(family: DataFrame, cols: list[str], own: str) -> DataFrame:
        f = joins.with_slot_time(joins.station_day(family, id_estacion, id_fecha), momentos)
        top = f.orderBy(F.desc("fk_momento"), F.desc("id")).limit(limite)
        return top.select(F.struct("fk_momento", "id", "momento", *cols).alias(own))

    h = newest(humedad, HUMIDITY_LIST, "_h")
    t = newest(temperatura, TEMPERATURE_LIST, "_t")
    both = h.unionByName(t, allowMissingColumns=True)

    def listed(col: str, cols: list[str]) -> F.Column:
        items = F.sort_array(F.collect_list(F.col(col)), asc=False)
        return F.transform(items, lambda r: F.struct(r["momento"].alias("momento"), *[r[c].alias(c) for c in cols]))

    return both.agg(listed("_h", HUMIDITY_LIST).alias("humedad"), listed("_t", TEMPERATURE_LIST).alias("temperatura"))


def recent_readings(spark: SparkSession, root: str) -> DataFrame:
    h, t, m = _store(spark, root, "humedad", "temperatura", "momentos")
    return recent_readings_of(h, t, m, REPORT_STATION, REPORT_DAY, RECENT_LIMIT)


# Owned-slot conditions ----------------------------------------------------


def owned_slot_conditions_of(
    estacion: DataFrame, ubicacion: DataFrame, momentos: DataFrame, vientos: DataFrame, humedad: DataFrame, temperatura: DataFrame
) -> DataFrame:
    """Every located station with one reading from the slot it owns with the latest time of day.

    Days play no part. Each family contributes the lowest-id row filed in
    that slot, whoever wrote it; no defaults are applied.
    """
    st = joins.located_stations(estacion, ubicacion).select("id_estacion", "nombre_estacion", "latitud", "longitud")
    owned = latest.owned_slots(momentos).select("fk_estacion", F.col("id_momento").alias("_slot"))
    w = latest.first_in_slot(vientos, ["direccion_del_viento"]).drop("id")
    h = latest.first_in_slot(humedad, ["humedad"]).drop("id")
    t = latest.first_in_slot(temperatura, ["temperatura"]).drop("id")
    j = st.join(owned, st["id_estacion"] == owned["fk_estacion"], "left").drop("fk_estacion")
    for fam in (w, h, t):
        j = j.join(fam, j["_slot"] == fam["fk_momento"], "left").drop("fk_momento")
    return j.select(
        "nombre_estacion", "latitud", "longitud", "direccion_del_viento", "humedad", "temperatura", "id_estacion"
    ).orderBy(*name_order()).drop("id_estacion")


def owned_slot_conditions(spark: SparkSession, root: str) -> DataFrame:
    return owned_slot_conditions_of(
        *_store(spark, root, "estacion", "ubicacion_estacion", "momentos", "vientos", "humedad", "temperatura")
    )


def owned_slot_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each station with the slot it owns with the latest time of day (NULLs when it owns none)."""
    estacion, momentos = _store(spark, root, "estacion", "momentos")
    owned = latest.owned_slots(momentos)
    e = estacion.select("id_estacion")
    return e.join(owned, e["id_estacion"] == owned["fk_estacion"], "left").select(
        "id_estacion", "id_momento", "fk_fecha", "momento"
    )


def ranked_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Each station's owned slot with the first wind reading filed in it; stations with neither stay."""
    estacion, momentos, vientos = _store(spark, root, "estacion", "momentos", "vientos")
    owned = latest.owned_slots(momentos).select("fk_estacion", "id_momento")
    first = latest.first_in_slot(vientos, ["direccion_del_viento"]).withColumnRenamed("id", "vientos_id")
    e = estacion.select("id_estacion")
    j = e.join(owned, e["id_estacion"] == owned["fk_estacion"], "left").drop("fk_estacion")
    return j.join(first, j["id_momento"] == first["fk_momento"], "left").select(
        "id_estacion", "id_momento", "vientos_id", "direccion_del_viento"
    )


def latest_reading_join(spark: SparkSession, root: str) -> DataFrame:
    """Every station with its latest humidity row, NULL when it has none."""
    estacion, humedad = _store(spark, root, "estacion", "humedad")
    h = latest.latest_per_station(humedad, ["humedad"])
    e = estacion.select("id_estacion")
    return e.join(h, e["id_estacion"] == h["fk_estacion"], "left").select(
        "id_estacion", F.col("id").alias("humedad_id"), "humedad"
    )


# Station-day report -------------------------------------------------------


def station_day_report_of(
    temperatura: DataFrame,
    humedad: DataFrame,
    vientos: DataFrame,
    fecha: DataFrame,
    estacion: DataFrame,
    jurisdiccion: DataFrame,
    id_estacion: int,
    id_fecha: int,
) -> DataFrame:
    """All combinations of one station-day's temperature, humidity and wind rows.

    Families are joined on station and day, not slot, so t, h and w rows
    give t*h*w rows. Every family is filtered to the station-day at its
    scan first, which bounds the product by that station-day's readings.
    """
    if id_estacion is None or id_fecha is None:
        raise ValueError("id_estacion and id_fecha are required")
    t = joins.station_day(temperatura, id_estacion, id_fecha).select("fk_fecha", "fk_estacion", "temperatura")
    h = joins.station_day(humedad, id_estacion, id_fecha).select(
        F.col("fk_fecha").alias("h_fecha"), F.col("fk_estacion").alias("h_estacion"), "humedad"
    )
    w = joins.station_day(vientos, id_estacion, id_fecha).select(
        F.col("fk_fecha").alias("w_fecha"),
        F.col("fk_estacion").alias("w_estacion"),
        "direccion_del_viento",
        "intensidad_del_viento",
    )
    f = fecha.where(F.col("id_fecha") == id_fecha).select("id_fecha", "momento")
    e = estacion.where(F.col("id_estacion") == id_estacion).select("id_estacion", "fk_jurisdiccion_estacion")
    je = jurisdiccion.select("id_jurisdiccion_estacion", "provincia", "comuna")
    j = (
        t.join(f, t["fk_fecha"] == f["id_fecha"])
        .join(e, t["fk_estacion"] == e["id_estacion"])
        .join(je, e["fk_jurisdiccion_estacion"] == je["id_jurisdiccion_estacion"])
    )
    j = j.join(h, (j["id_fecha"] == h["h_fecha"]) & (j["id_estacion"] == h["h_estacion"]))
    j = j.join(w, (j["id_fecha"] == w["w_fecha"]) & (j["id_estacion"] == w["w_estacion"]))
    return j.select("temperatura", "humedad", "direccion_del_viento", "intensidad_del_viento", "momento", "provincia", "comuna")


def station_day_report(spark: SparkSession, root: str) -> DataFrame:
    return station_day_report_of(
        *_store(spark, root, "temperatura", "humedad", "vientos", "fecha", "estacion", "jurisdiccion_estacion"),
        REPORT_STATION,
        REPORT_DAY,
    )


def station_day_filter(spark: SparkSession, root: str) -> DataFrame:
    """All temperature rows of the report's station-day, unchanged."""
    (t,) = _store(spark, root, "temperatura")
    return joins.station_day(t, REPORT_STATION, REPORT_DAY)


def family_fanout_join(spark: SparkSession, root: str) -> DataFrame:
    """Per station-day present in all three families: row counts and the size of their many-to-many join.

    The product is computed from per-family counts (three partial
    aggregates) rather than by materialising the join.
    """
    t, h, w = _store(spark, root, "temperatura", "humedad", "vientos")

    def counts(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("fk_fecha").isNotNull() & F.col("fk_estacion").isNotNull())
            .groupBy("fk_fecha", "fk_estacion")
            .agg(F.count(F.lit(1)).alias(name))
        )

    j = counts(t, "t_rows").join(counts(h, "h_rows"), ["fk_fecha", "fk_estacion"]).join(
        counts(w, "w_rows"), ["fk_fecha", "fk_estacion"]
    )
    return j.withColumn("combinations", F.col("t_rows") * F.col("h_rows") * F.col("w_rows"))


# Simple joins and projections ---------------------------------------------


def station_location_join(spark: SparkSession, root: str) -> DataFrame:
    e, u = _store(spark, root, "estacion", "ubicacion_estacion")
    return joins.located_stations(e, u).select("id_estacion", "nombre_estacion", "latitud", "longitud", "altura")


def station_jurisdiction_join(spark: SparkSession, root: str) -> DataFrame:
    e, j = _store(spark, root, "estacion", "jurisdiccion_estacion")
    return joins.stations_with_jurisdiction(e, j).select(
        "id_estacion", "provincia", "comuna", "region", "numero_region"
    )


def reading_slot_join(spark: SparkSession, root: str) -> DataFrame:
    h, m = _store(spark, root, "humedad", "momentos")
    return joins.with_slot_time(h, m).select("id", "fk_estacion", "fk_fecha", "momento", "humedad")


def reading_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Temperature rows with their day and station attributes."""
    t, f, e = _store(spark, root, "temperatura", "fecha", "estacion")
    f = f.select("id_fecha", F.col("momento").alias("dia"))
    e = e.select("id_estacion", "codigo_nacional", "nombre_estacion")
    return (
        t.join(f, t["fk_fecha"] == f["id_fecha"])
        .join(e, t["fk_estacion"] == e["id_estacion"])
        .select("id", "dia", "codigo_nacional", "nombre_estacion", "temperatura")
    )


def null_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Wind rows with the API defaults: '' for a missing direction, 0 for a missing intensity."""
    (v,) = _store(spark, root, "vientos")
    return v.select(
        "id",
        text_default("direccion_del_viento").alias("direccion_del_viento"),
        number_default("intensidad_del_viento").alias("intensidad_del_viento"),
    )


# Sorts, limits and windows ------------------------------------------------


def reading_top_k_of(temperatura: DataFrame, k: int) -> DataFrame:
    """The first ``k`` temperature rows by slot id (NULL first) then id, both descending."""
    if k is None or k < 0:
        raise ValueError("k must be a non-negative number")
    order = [F.desc_nulls_first("fk_momento"), F.desc("id")]
    top = temperatura.orderBy(*order).limit(k)
    # At most k rows reach this window: k is the size of the report.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "fk_momento", "temperatura"
    )


def reading_top_k(spark: SparkSession, root: str) -> DataFrame:
    (t,) = _store(spark, root, "temperatura")
    return reading_top_k_of(t, TOP_K)


def latest_day(spark: SparkSession, root: str) -> DataFrame:
    """The stored day row with the highest id; no row when the table is empty."""
    (f,) = _store(spark, root, "fecha")
    return f.orderBy(F.desc("id_fecha")).limit(1)


def by_name(stations: DataFrame, collation: str | None = None) -> DataFrame:
    """Stations with their place by name, in code-point order or that of a language; NULL last, ties by id."""
    name = F.collate("nombre_estacion", collation) if collation else F.col("nombre_estacion")
    return places(stations, [name.asc_nulls_last(), F.col("id_estacion").asc()])


def station_name_sort(spark: SparkSession, root: str) -> DataFrame:
    """Every station with its 1-based place in name order (NULL names last, ties by id)."""
    (e,) = _store(spark, root, "estacion")
    return by_name(e.select("id_estacion", "nombre_estacion"))


def station_directory(spark: SparkSession, root: str, collation: str = "es") -> DataFrame:
    """All stations with place and position, in a language's alphabetical order (Spanish by default)."""
    e, u, j = _store(spark, root, "estacion", "ubicacion_estacion", "jurisdiccion_estacion")
    placed = by_name(
        e.select("id_estacion", "nombre_estacion", "fk_ubicacion_estacion", "fk_jurisdiccion_estacion"), collation
    )
    return (
        placed.join(u, placed["fk_ubicacion_estacion"] == u["id_ubicacion_estacion"], "left")
        .join(j, placed["fk_jurisdiccion_estacion"] == j["id_jurisdiccion_estacion"], "left")
        .select(
            "pos", "id_estacion", "nombre_estacion", "comuna", "provincia", "region", "latitud", "longitud", "altura"
        )
    )


def store_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the store's tables as SQL views and count every column's rows and filled rows through them."""
    store.register_views(spark, root)
    profiles = []
    for name, schema in schemas.STORE.items():
        filled = ", ".join(f"count({f.name}) AS {f.name}" for f in schema.fields)
        columns = ", ".join(
            f"struct('{f.name}' AS column_name, {i} AS position, '{f.dataType.simpleString()}' AS column_type, "
            f"{f.name} AS n_filled)"
            for i, f in enumerate(schema.fields, 1)
        )
        profiles.append(
            f"SELECT '{name}' AS view_name, n_rows, inline(array({columns})) "
            f"FROM (SELECT count(*) AS n_rows, {filled} FROM {name})"
        )
    found = spark.sql(" UNION ALL ".join(profiles))
    return found.select("view_name", "column_name", "position", "column_type", "n_rows", "n_filled")


def slot_row_number(spark: SparkSession, root: str) -> DataFrame:
    """Each wind row's 1-based position in its slot by id; NULL slots number together.

    Numbered in blocks of ids within each slot, so a slot shared by every
    station never lands in one task whole.
    """
    (v,) = _store(spark, root, "vientos")
    r = sequence(v.select("id", "fk_momento"), order_cols=[], pos_col="id", out_col="rn", partition_cols=["fk_momento"])
    return r.select("id", "fk_momento", F.col("rn").cast("int").alias("rn"))


def reading_nest(spark: SparkSession, root: str) -> DataFrame:
    """Per station-day: its humidity and temperature rows as two ordered lists.

    Lists run by slot id descending with NULL first, then id descending;
    a family without rows gives an empty list. Collection uses a partial
    aggregate, so each task only combines its own rows of a station-day.
    """
    h, t = _store(spark, root, "humedad", "temperatura")

    def tagged(df: DataFrame, tag: str, value: str) -> DataFrame:
        return df.where(F.col("fk_estacion").isNotNull() & F.col("fk_fecha").isNotNull()).select(
            "fk_estacion",
            "fk_fecha",
            F.lit(tag).alias("_family"),
            F.struct(
                F.col("fk_momento").isNull().alias("k0"),
                F.col("fk_momento").alias("k1"),
                F.col("id").alias("k2"),
                F.col(value).alias("v"),
            ).alias("_r"),
        )

    both = tagged(h, "h", "humedad").unionByName(tagged(t, "t", "temperatura"))

    def listed(tag: str, value: str) -> F.Column:
        items = F.sort_array(F.collect_list(F.when(F.col("_family") == tag, F.col("_r"))), asc=False)
        return F.transform(
            items, lambda r: F.struct(r["k2"].alias("id"), r["k1"].alias("fk_momento"), r["v"].alias(value))
        )

    return both.groupBy("fk_estacion", "fk_fecha").agg(
        listed("h", "humedad").alias("humedad"), listed("t", "temperatura").alias("temperatura")
    )


def station_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day with wind readings: readings, distinct slots, hours covered and hours without a reading.

    An hour counts as covered when a reading's slot time falls in it; the
    slot join is on the slot id alone, and readings without a known slot
    count as readings but cover no hour.
    """
    v, m = _store(spark, root, "vientos", "momentos")
    v = v.where(F.col("fk_estacion").isNotNull() & F.col("fk_fecha").isNotNull())
    # One row per station, day and slot first: repeated readings collapse
    # map-side, each slot is then counted once, and only one distinct count
    # (hours) is left, which needs no row expansion.
    per_slot = v.groupBy("fk_estacion", "fk_fecha", "fk_momento").agg(F.count(F.lit(1)).alias("_n"))
    hours = m.select("id_momento", F.substring("momento", 1, 2).alias("_hour"))
    j = per_slot.join(hours, per_slot["fk_momento"] == hours["id_momento"], "left")
    return (
        j.groupBy("fk_estacion", "fk_fecha")
        .agg(
            F.sum("_n").alias("n_readings"),
            F.count("fk_momento").alias("n_slots"),
            F.count_distinct("_hour").alias("hours_covered"),
        )
        .withColumn("hours_missing", F.greatest(F.lit(24) - F.col("hours_covered"), F.lit(0)))
    )


def station_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day in any reading family: counts, lowest, highest and mean readings.

    Temperature and humidity give their row count, minimum, maximum and
    mean of the current value; wind gives its row count and highest
    current intensity. A station-day missing from a family has zero rows and
    NULL values for it. ``day`` is the date of the stored day row, NULL when
    the day id is unknown. The three families' narrow columns are unioned
    and aggregated once, so the whole summary is one partial aggregate and
    one shuffle on the station-day key; the day table is a small dimension.
    """
    t, h, w, fecha = _store(spark, root, "temperatura", "humedad", "vientos", "fecha")
    keys = ["fk_estacion", "fk_fecha"]
    values = {"temperatura": t, "humedad": h, "intensidad_del_viento": w}

    def narrow(df: DataFrame, own: str) -> DataFrame:
        cols = [(F.col(c) if c == own else F.lit(None).cast("float")).alias(c) for c in values]
        flags = [F.lit(1 if c == own else 0).alias(f"_is_{c}") for c in values]
        return df.where(F.col("fk_estacion").isNotNull() & F.col("fk_fecha").isNotNull()).select(*keys, *cols, *flags)

    rows = narrow(t, "temperatura").unionByName(narrow(h, "humedad")).unionByName(narrow(w, "intensidad_del_viento"))
    summary = rows.groupBy(*keys).agg(
        F.sum("_is_temperatura").cast("long").alias("n_temperature"),
        F.min("temperatura").alias("temperatura_min"),
        F.max("temperatura").alias("temperatura_max"),
        F.avg("temperatura").alias("temperatura_mean"),
        F.sum("_is_humedad").cast("long").alias("n_humidity"),
        F.min("humedad").alias("humedad_min"),
        F.max("humedad").alias("humedad_max"),
        F.avg("humedad").alias("humedad_mean"),
        F.sum("_is_intensidad_del_viento").cast("long").alias("n_wind"),
        F.max("intensidad_del_viento").alias("intensidad_del_viento_max"),
    )
    days = fecha.select(F.col("id_fecha").alias("fk_fecha"), F.to_date("momento").alias("day"))
    return summary.join(days, "fk_fecha", "left").select(
        "fk_estacion",
        "fk_fecha",
        "day",
        "n_temperature",
        "temperatura_min",
        "temperatura_max",
        "temperatura_mean",
        "n_humidity",
        "humedad_min",
        "humedad_max",
        "humedad_mean",
        "n_wind",
        "intensidad_del_viento_max",
    )
