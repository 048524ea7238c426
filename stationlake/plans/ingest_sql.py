"""Reference SQL (DuckDB) for the reading ingest and its steps.

Each constant states, over the feed and store tables registered as views
under their own names, what one ingest query returns. Tests run the Spark
query and the statement on the same tables and compare the rows. The SQL
shares one chain of common table expressions, built here from the key
lists, so every statement applies the same rules.
"""

from __future__ import annotations

from .. import schemas

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"
_OBSERVED = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"

READING_KEYS = ["CodigoNacional", "momento"] + [k for k, _ in schemas.MEASUREMENT_FIELDS]


def _falsy(k: str, keep_zero: bool) -> str:
    zero = "" if keep_zero else f" OR (t_{k} IN {_NUMERIC_TYPES} AND TRY_CAST(s_{k} AS DOUBLE) = 0)"
    return (
        f"(t_{k} IS NULL OR t_{k} = 'NULL' OR (t_{k} = 'VARCHAR' AND s_{k} = '')"
        f" OR (t_{k} = 'BOOLEAN' AND s_{k} = 'false'){zero})"
    )


def _number_text(k: str) -> str:
    return (
        f"(CASE WHEN t_{k} IN {_NUMERIC_TYPES} THEN s_{k}"
        f" WHEN t_{k} = 'VARCHAR' AND regexp_full_match(s_{k}, '{_DECIMAL}') THEN s_{k} END)"
    )


def _value(k: str, keep_zero: bool) -> str:
    return f"(CASE WHEN NOT {_falsy(k, keep_zero)} THEN TRY_CAST({_number_text(k)} AS FLOAT) END)"


def _direction(k: str, keep_zero: bool) -> str:
    return (
        f"(CASE WHEN NOT {_falsy(k, keep_zero)} THEN CASE WHEN t_{k} = 'VARCHAR' THEN s_{k}"
        f" WHEN t_{k} IN {_NUMERIC_TYPES} THEN regexp_replace(s_{k}, '\\.0$', '') END END)"
    )


def _bad_value() -> str:
    parts = []
    for k, _ in schemas.MEASUREMENT_FIELDS:
        if k == schemas.DIRECTION_KEY:
            parts.append(f"(NOT {_falsy(k, False)} AND NOT (t_{k} = 'VARCHAR' OR t_{k} IN {_NUMERIC_TYPES}))")
        else:
            parts.append(f"(NOT {_falsy(k, False)} AND {_number_text(k)} IS NULL)")
    return "(" + " OR ".join(parts) + ")"


def _observed(k: str = "momento") -> str:
    return (
        f"(CASE WHEN t_{k} = 'VARCHAR' AND regexp_full_match(s_{k}, '{_OBSERVED}') THEN TRY_CAST("
        f"CASE WHEN regexp_matches(s_{k}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN replace(s_{k}, 'T', ' ')"
        f" ELSE replace(s_{k}, 'T', ' ') || '+00:00' END AS TIMESTAMPTZ) END)"
    )


def _code(k: str = "CodigoNacional") -> str:
    return (
        f"(CASE WHEN t_{k} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_{k} AS INTEGER)"
        f" WHEN t_{k} = 'VARCHAR' AND regexp_full_match(s_{k}, '{_INTEGER}') THEN TRY_CAST(s_{k} AS INTEGER) END)"
    )


def features_cte(feed: str = "lecturas", keys=None) -> str:
    """Distinct features of successful polls of one feed, with their raw key values and types."""
    kv = ",\n    ".join(
        f"CASE WHEN props_ok THEN json_type(properties, '$.{k}') END AS t_{k},\n"
        f"    CASE WHEN props_ok THEN json_extract_string(properties, '$.{k}') END AS s_{k}"
        for k in (READING_KEYS if keys is None else keys)
    )
    return f"""feats AS (
  SELECT poll_name, feature_pos, any_value(coordinates) AS coordinates, any_value(properties) AS properties
  FROM feed_features GROUP BY poll_name, feature_pos
),
rf AS (
  SELECT f.poll_name, f.feature_pos, f.coordinates, f.properties, p.fetched_at, p.landed_at,
    COALESCE(CASE WHEN json_valid(f.properties) THEN json_type(f.properties) = 'OBJECT' END, false) AS props_ok
  FROM feats f JOIN feed_polls p USING (poll_name)
  WHERE p.feed = '{feed}' AND p.http_status = 200
),
kv AS (
  SELECT *,
    {kv}
  FROM rf
)"""


def validated_cte(keep_zero: bool = False) -> str:
    values = ",\n    ".join(
        (_direction(k, keep_zero) if k == schemas.DIRECTION_KEY else _value(k, keep_zero)) + f" AS {c}"
        for k, c in schemas.MEASUREMENT_FIELDS
    )
    return f"""{features_cte()},
typed AS (
  SELECT poll_name, feature_pos, properties, fetched_at, landed_at, props_ok,
    {_code()} AS codigo_nacional,
    {_observed()} AS observed_at,
    {values},
    {_bad_value()} AS bad_value
  FROM kv
),
codes AS (
  SELECT codigo_nacional, min(id_estacion) AS fk_estacion FROM estacion
  WHERE codigo_nacional IS NOT NULL GROUP BY codigo_nacional
),
validated AS (
  SELECT t.*, c.fk_estacion,
    strftime(timezone('UTC', t.observed_at), '%H:%M:%S') AS momento,
    CASE WHEN NOT t.props_ok THEN 'bad_json'
         WHEN c.fk_estacion IS NULL THEN 'unknown_station'
         WHEN t.observed_at IS NULL THEN 'bad_momento'
         WHEN t.bad_value THEN 'bad_value'
         WHEN length(t.direccion_del_viento) > 50 THEN 'too_long' END AS reason
  FROM typed t LEFT JOIN codes c USING (codigo_nacional)
)"""


def ingest_cte(keep_zero: bool = False, arrival: str = "fetched_at") -> str:
    """Everything up to the reading rows, with arrival ordered by ``arrival``."""
    if arrival == "fetched_at":
        new_day_order = "day"
        day_source = "SELECT DISTINCT day FROM pd"
    else:
        new_day_order = "first_landed, first_poll"
        day_source = f"SELECT day, min({arrival}) AS first_landed, arg_min(poll_name, ({arrival}, poll_name)) AS first_poll FROM pd GROUP BY day"
    return f"""WITH {validated_cte(keep_zero)},
pd AS (
  SELECT poll_name, {arrival}, CAST(timezone('UTC', fetched_at) AS DATE) AS day
  FROM feed_polls WHERE feed = 'lecturas'
),
sd AS (
  SELECT CAST(momento AS DATE) AS day, max(id_fecha) AS stored_id FROM fecha
  WHERE momento IS NOT NULL GROUP BY 1
),
nd AS (
  SELECT day, (SELECT COALESCE(max(id_fecha), 0) FROM fecha) + row_number() OVER (ORDER BY {new_day_order}) AS new_id
  FROM ({day_source}) x WHERE day NOT IN (SELECT day FROM sd)
),
days AS (
  SELECT pd.poll_name, pd.day, COALESCE(sd.stored_id, nd.new_id) AS id_fecha, sd.stored_id IS NULL AS created
  FROM pd LEFT JOIN sd USING (day) LEFT JOIN nd USING (day)
),
acc AS (
  SELECT v.*, d.id_fecha AS fk_fecha,
    row_number() OVER (ORDER BY v.{arrival}, v.poll_name, v.feature_pos) AS seq
  FROM validated v JOIN days d USING (poll_name) WHERE v.reason IS NULL
),
pairs AS (
  SELECT fk_fecha, momento, min(seq) AS first_seq, arg_min(fk_estacion, seq) AS owner,
    arg_min(poll_name, seq) AS first_poll, arg_min(feature_pos, seq) AS first_pos
  FROM acc GROUP BY fk_fecha, momento
),
ss AS (SELECT fk_fecha, momento, min(id_momento) AS stored_id FROM momentos GROUP BY fk_fecha, momento),
ns AS (
  SELECT p.fk_fecha, p.momento, p.owner,
    (SELECT COALESCE(max(id_momento), 0) FROM momentos) + row_number() OVER (ORDER BY p.first_seq) AS new_id
  FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM ss WHERE ss.fk_fecha = p.fk_fecha AND ss.momento = p.momento)
),
slots AS (
  SELECT p.fk_fecha, p.momento, COALESCE(ss.stored_id, ns.new_id) AS fk_momento
  FROM pairs p LEFT JOIN ss USING (fk_fecha, momento) LEFT JOIN ns USING (fk_fecha, momento)
),
readings AS (
  SELECT (SELECT COALESCE(max(id), 0) FROM vientos) + a.seq AS id, s.fk_momento, a.fk_fecha, a.fk_estacion,
    {", ".join("a." + c for _, c in schemas.WIND_FIELDS)},
    {", ".join("a." + c for _, c in schemas.HUMIDITY_FIELDS)},
    {", ".join("a." + c for _, c in schemas.TEMPERATURE_FIELDS)},
    a.observed_at, a.fetched_at, a.poll_name, a.feature_pos
  FROM acc a JOIN slots s USING (fk_fecha, momento)
)"""


NEW_READINGS_SQL = ingest_cte() + "\nSELECT * FROM readings"
NEW_READINGS_KEEP_ZERO_SQL = ingest_cte(keep_zero=True) + "\nSELECT * FROM readings"
NEW_READINGS_IN_LANDING_ORDER_SQL = ingest_cte(arrival="landed_at") + "\nSELECT * FROM readings"
POLL_DAYS_SQL = ingest_cte() + "\nSELECT poll_name, day, id_fecha, created FROM days"
SLOT_FIRST_WRITERS_SQL = (
    ingest_cte()
    + "\nSELECT fk_fecha, momento, first_poll AS poll_name, first_pos AS feature_pos, owner AS fk_estacion FROM pairs"
)
NEW_SLOTS_SQL = (
    ingest_cte() + "\nSELECT new_id AS id_momento, owner AS fk_estacion, fk_fecha, momento FROM ns"
)
READING_SLOTS_SQL = (
    ingest_cte()
    + "\nSELECT a.poll_name, a.feature_pos, a.fk_fecha, a.momento, s.fk_momento FROM acc a JOIN slots s USING (fk_fecha, momento)"
)
REJECT_REASONS_SQL = "WITH " + validated_cte() + "\nSELECT poll_name, feature_pos, reason FROM validated"
LATE_READINGS_SQL = (
    "WITH "
    + validated_cte()
    + """
SELECT poll_name, feature_pos, observed_at, fetched_at,
  CAST(floor((epoch_us(fetched_at) - epoch_us(observed_at)) / 60000000.0) AS BIGINT) AS lag_minutes
FROM validated
WHERE reason IS NULL
  AND CAST(timezone('UTC', observed_at) AS DATE) <> CAST(timezone('UTC', fetched_at) AS DATE)"""
)


def _with_feed_families(arrival: str) -> str:
    return (
        ingest_cte(arrival=arrival)
        + """,
vientos_all AS (
  SELECT id, fk_momento, fk_fecha, fk_estacion, direccion_del_viento, intensidad_del_viento FROM vientos
  UNION ALL SELECT id, fk_momento, fk_fecha, fk_estacion, direccion_del_viento, intensidad_del_viento FROM readings),
humedad_all AS (
  SELECT id, fk_momento, fk_fecha, fk_estacion, humedad FROM humedad
  UNION ALL SELECT id, fk_momento, fk_fecha, fk_estacion, humedad FROM readings),
temperatura_all AS (
  SELECT id, fk_momento, fk_fecha, fk_estacion, temperatura FROM temperatura
  UNION ALL SELECT id, fk_momento, fk_fecha, fk_estacion, temperatura FROM readings)"""
    )


def _feed_current_conditions(arrival: str) -> str:
    from .queries_sql import current_conditions_sql

    conditions = current_conditions_sql("vientos_all", "humedad_all", "temperatura_all")
    # Both parts have named tables of their own; they form one list.
    return _with_feed_families(arrival) + "," + conditions.strip().removeprefix("WITH")


# Current conditions over the stored families plus the rows an ingest of the whole feed adds.
FEED_CURRENT_CONDITIONS_SQL = _feed_current_conditions("fetched_at")
# The same with the feed taken in landing order, as the stream ingests it.
STREAM_CURRENT_CONDITIONS_SQL = _feed_current_conditions("landed_at")

# Rejected reading features per poll and reason.
REJECT_SUMMARY_SQL = (
    "WITH "
    + validated_cte()
    + """
SELECT poll_name, fetched_at, reason, count(*) AS n_features
FROM validated WHERE reason IS NOT NULL GROUP BY poll_name, fetched_at, reason"""
)
