"""Reference SQL (DuckDB) for the questions over the landed feed and for the station load."""

from __future__ import annotations

from .. import schemas
from .ingest_sql import (
    _DECIMAL,
    _INTEGER,
    _NUMERIC_TYPES,
    _code,
    _falsy,
    _number_text,
    _observed,
    _value,
    features_cte,
    validated_cte,
)

_DISTINCT_FEATURES = """feats AS (
  SELECT poll_name, feature_pos, any_value(coordinates) AS coordinates, any_value(properties) AS properties
  FROM feed_features GROUP BY poll_name, feature_pos
)"""


def _coord(i: int) -> str:
    e = f"coordinates[{i + 1}]"
    return f"(CASE WHEN regexp_full_match({e}, '{_DECIMAL}') THEN TRY_CAST({e} AS FLOAT) END)"


def _coord_bad(i: int) -> str:
    e = f"coordinates[{i + 1}]"
    return f"COALESCE({e} IS NOT NULL AND {e} <> '' AND NOT regexp_full_match({e}, '{_DECIMAL}'), false)"


FEATURE_EXPLODE_SQL = f"""
WITH {_DISTINCT_FEATURES}
SELECT f.poll_name, f.feature_pos, p.feed, p.fetched_at, p.http_status, f.coordinates, f.properties
FROM feats f LEFT JOIN feed_polls p USING (poll_name)
"""

FEED_SCAN_SQL = f"""
WITH {_DISTINCT_FEATURES},
items AS (
  SELECT poll_name,
    list({{'feature_pos': feature_pos, 'coordinates': coordinates, 'properties': properties}} ORDER BY feature_pos) AS items,
    arg_max(properties, feature_pos) AS last_props
  FROM feats GROUP BY poll_name
)
SELECT p.poll_name, p.feed, p.fetched_at, p.http_status,
  CASE WHEN p.http_status = 200 THEN COALESCE(i.items, []) END AS features,
  COALESCE(p.complete = false, false)
    OR (i.items IS NOT NULL AND NOT COALESCE(CASE WHEN json_valid(i.last_props)
                                                  THEN json_type(i.last_props) = 'OBJECT' END, false)) AS truncated
FROM feed_polls p LEFT JOIN items i USING (poll_name)
"""

SURROGATE_KEYS_SQL = f"""
WITH {_DISTINCT_FEATURES}
SELECT f.poll_name, f.feature_pos, row_number() OVER (ORDER BY p.fetched_at, f.poll_name, f.feature_pos) AS seq
FROM feats f JOIN feed_polls p USING (poll_name)
"""

# Every poll against every poll of its feed that landed strictly earlier.
LATE_LANDING_REPORT_SQL = """
SELECT p.feed, p.poll_name, p.fetched_at, p.landed_at, p.http_status, f.frontier AS frontier_fetched_at,
  (epoch_us(f.frontier) - epoch_us(p.fetched_at)) / 1e6 AS behind_seconds,
  (epoch_us(p.landed_at) - epoch_us(p.fetched_at)) / 1e6 AS landing_delay_seconds
FROM feed_polls p,
  LATERAL (SELECT max(q.fetched_at) AS frontier FROM feed_polls q
           WHERE q.feed IS NOT DISTINCT FROM p.feed AND q.landed_at < p.landed_at) f
WHERE f.frontier > p.fetched_at
"""

COORDINATE_EXTRACT_SQL = f"""
WITH {_DISTINCT_FEATURES}
SELECT poll_name, feature_pos, {_coord(0)} AS longitud, {_coord(1)} AS latitud FROM feats
"""

_MOMENT = f"""WITH {_DISTINCT_FEATURES},
m AS (
  SELECT poll_name, feature_pos,
    CASE WHEN ok THEN json_type(properties, '$.momento') END AS t_momento,
    CASE WHEN ok THEN json_extract_string(properties, '$.momento') END AS s_momento
  FROM (SELECT *, COALESCE(CASE WHEN json_valid(properties) THEN json_type(properties) = 'OBJECT' END, false) AS ok
        FROM feats)
),
o AS (SELECT poll_name, feature_pos, {_observed()} AS observed_at FROM m)"""

TIMESTAMP_PARSE_SQL = _MOMENT + "\nSELECT poll_name, feature_pos, observed_at FROM o"
TIMEZONE_SHIFT_SQL = (
    _MOMENT + "\nSELECT poll_name, feature_pos, timezone('America/Santiago', observed_at) AS observed_local FROM o"
)
TIME_OF_DAY_SQL = (
    _MOMENT + "\nSELECT poll_name, feature_pos, strftime(timezone('UTC', observed_at), '%H:%M:%S') AS momento FROM o"
)

JSON_FIELD_SQL = f"""
WITH {_DISTINCT_FEATURES},
j AS (SELECT *, COALESCE(CASE WHEN json_valid(properties) THEN json_type(properties) = 'OBJECT' END, false) AS ok
      FROM feats)
SELECT poll_name, feature_pos,
  CASE WHEN ok THEN json_extract(properties, '$.CodigoNacional')::VARCHAR END AS codigo_json,
  CASE WHEN ok THEN json_extract(properties, '$.momento')::VARCHAR END AS momento_json,
  CASE WHEN ok THEN json_extract(properties, '$.temperatura')::VARCHAR END AS temperatura_json
FROM j
"""

UTC_DAY_SQL = """
SELECT poll_name, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
  CAST(timezone('UTC', fetched_at) AS DATE) = (SELECT CAST(momento AS DATE) FROM fecha ORDER BY id_fecha DESC LIMIT 1)
    AS same_as_latest
FROM feed_polls
"""

TABLE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {s.fields[0].name} IS NULL) AS null_first_column FROM {t}"
    for t, s in schemas.STORE.items()
)

_READING_SELECT = "WITH " + features_cte() + "\n"

WIND_PROJECT_SQL = (
    "WITH "
    + validated_cte()
    + """
SELECT poll_name, feature_pos, direccion_del_viento, intensidad_del_viento, intensidad_viento_maximo_6h,
  intensidad_viento_maximo_hoy, intensidad_viento_maximo_manana FROM typed"""
)
HUMIDITY_PROJECT_SQL = (
    "WITH "
    + validated_cte()
    + "\nSELECT poll_name, feature_pos, humedad, humedad_6h, humedad_minima_hoy, humedad_minima_manana FROM typed"
)
TEMPERATURE_PROJECT_SQL = (
    "WITH "
    + validated_cte()
    + "\nSELECT poll_name, feature_pos, temperatura, temperatura_6h, temperatura_maxima_hoy,"
    " temperatura_maxima_manana FROM typed"
)

_MEASURE_KEYS = [k for k, _ in schemas.MEASUREMENT_FIELDS]
FALSY_TO_NULL_SQL = (
    _READING_SELECT
    + "SELECT poll_name, feature_pos,\n  CASE WHEN props_ok THEN CAST("
    + " + ".join(f"CASE WHEN {_falsy(k, False)} THEN 1 ELSE 0 END" for k in _MEASURE_KEYS)
    + " AS INTEGER) END AS n_nulled,\n  CASE WHEN props_ok THEN CAST(13 - ("
    + " + ".join(f"CASE WHEN {_falsy(k, False)} THEN 1 ELSE 0 END" for k in _MEASURE_KEYS)
    + ") AS INTEGER) END AS n_kept\nFROM kv"
)

COLUMN_CAST_SQL = (
    _READING_SELECT
    + f"SELECT poll_name, feature_pos, {_value('temperatura', False)} AS temperatura,"
    + f" {_value('humedad', False)} AS humedad,\n  CAST("
    + " + ".join(
        f"CASE WHEN NOT {_falsy(k, False)} AND {_number_text(k)} IS NULL THEN 1 ELSE 0 END"
        for k in schemas.NUMERIC_MEASUREMENT_KEYS
    )
    + " AS INTEGER) AS cast_failures\nFROM kv"
)

_CODES = """codes AS (
  SELECT codigo_nacional, min(id_estacion) AS fk_estacion FROM estacion
  WHERE codigo_nacional IS NOT NULL GROUP BY codigo_nacional
)"""

STATION_LOOKUP_SQL = (
    "WITH "
    + features_cte(keys=["CodigoNacional"])
    + ",\n"
    + _CODES
    + f"""
SELECT k.poll_name, k.feature_pos, c.codigo_nacional, c.fk_estacion AS id_estacion
FROM kv k JOIN codes c ON c.codigo_nacional = {_code()}"""
)

UNKNOWN_STATIONS_SQL = (
    "WITH "
    + features_cte(keys=["CodigoNacional"])
    + ",\n"
    + _CODES
    + f"""
SELECT k.poll_name, k.feature_pos, json_extract(k.properties, '$.CodigoNacional')::VARCHAR AS codigo_raw
FROM kv k
WHERE k.props_ok AND NOT EXISTS (SELECT 1 FROM codes c WHERE c.codigo_nacional = {_code()})"""
)

# Station-load features, typed, with the load's validity rule.
_STATION_KEYS = ["CodigoNacional", "nombreEstacion", "altura", "provincia", "comuna", "region", "NumeroRegion"]


def _int(k: str) -> str:
    return (
        f"(CASE WHEN t_{k} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_{k} AS INTEGER)"
        f" WHEN t_{k} = 'VARCHAR' AND regexp_full_match(s_{k}, '{_INTEGER}') THEN TRY_CAST(s_{k} AS INTEGER) END)"
    )


def _text(k: str) -> str:
    return f"(CASE WHEN t_{k} IN ('VARCHAR', 'BOOLEAN') OR t_{k} IN {_NUMERIC_TYPES} THEN s_{k} END)"


STATIONS_CTE = (
    features_cte("estaciones", _STATION_KEYS)
    + f""",
st AS (
  SELECT poll_name, feature_pos, fetched_at, props_ok,
    {_int('CodigoNacional')} AS codigo_nacional, {_text('nombreEstacion')} AS nombre_estacion,
    {_coord(1)} AS latitud, {_coord(0)} AS longitud, {_int('altura')} AS altura,
    {_text('provincia')} AS provincia, {_text('comuna')} AS comuna, {_text('region')} AS region,
    {_int('NumeroRegion')} AS numero_region,
    (NOT props_ok
     OR {' OR '.join(f"(t_{k} IS NOT NULL AND t_{k} <> 'NULL' AND {_int(k)} IS NULL)" for k in ['CodigoNacional', 'altura', 'NumeroRegion'])}
     OR {' OR '.join(f"COALESCE(length({_text(k)}) > 50, false)" for k in ['nombreEstacion', 'provincia', 'comuna', 'region'])}
     OR {_coord_bad(0)} OR {_coord_bad(1)}) AS invalid
  FROM kv
)"""
)

LOCATION_PROJECT_SQL = "WITH " + STATIONS_CTE + "\nSELECT poll_name, feature_pos, latitud, longitud, altura FROM st"
JURISDICTION_PROJECT_SQL = (
    "WITH " + STATIONS_CTE + "\nSELECT poll_name, feature_pos, provincia, comuna, region, numero_region FROM st"
)
STATION_PROJECT_SQL = "WITH " + STATIONS_CTE + "\nSELECT poll_name, feature_pos, codigo_nacional, nombre_estacion FROM st"


def _load(rank_source: str) -> str:
    return f"""
SELECT (SELECT COALESCE(max(id_estacion), 0) FROM estacion) + r AS id_estacion,
  (SELECT COALESCE(max(id_ubicacion_estacion), 0) FROM ubicacion_estacion) + r AS id_ubicacion_estacion,
  (SELECT COALESCE(max(id_jurisdiccion_estacion), 0) FROM jurisdiccion_estacion) + r AS id_jurisdiccion_estacion,
  codigo_nacional, nombre_estacion, latitud, longitud, altura, provincia, comuna, region, numero_region
FROM ({rank_source}) x"""


LOAD_STATIONS_SQL = "WITH " + STATIONS_CTE + _load(
    "SELECT *, row_number() OVER (ORDER BY fetched_at, poll_name, feature_pos) AS r FROM st WHERE NOT invalid"
)

LOAD_NEW_STATIONS_SQL = "WITH " + STATIONS_CTE + _load(
    """SELECT *, row_number() OVER (ORDER BY fetched_at, poll_name, feature_pos) AS r FROM (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY codigo_nacional ORDER BY fetched_at, poll_name, feature_pos) AS k
        FROM st WHERE NOT invalid
          AND (codigo_nacional IS NULL
               OR codigo_nacional NOT IN (SELECT codigo_nacional FROM estacion WHERE codigo_nacional IS NOT NULL))
      ) WHERE codigo_nacional IS NULL OR k = 1)"""
)
