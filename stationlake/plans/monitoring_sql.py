"""Reference SQL (DuckDB) for watching the network, fire weather and looking back."""

from __future__ import annotations

from .feed_sql import LOAD_STATIONS_SQL, STATIONS_CTE
from .history_sql import _PLACED, READING_HISTORY_SQL, _latest
from .ingest_sql import NEW_READINGS_SQL, validated_cte

# Every station row with the id under which it is known.
_KNOWN = """stations AS (
  SELECT id_estacion AS raw, min(id_estacion) OVER (
    PARTITION BY coalesce('code ' || codigo_nacional, 'id ' || id_estacion)) AS id_estacion
  FROM estacion)"""

STATION_SILENCE_SQL = f"""
WITH {validated_cte()}, {_KNOWN},
period AS (
  SELECT min(fetched_at) AS a, max(fetched_at) AS b FROM feed_polls WHERE feed = 'lecturas' AND http_status = 200),
stored AS (
  SELECT fk_estacion, fk_fecha, fk_momento FROM vientos UNION SELECT fk_estacion, fk_fecha, fk_momento FROM humedad
  UNION SELECT fk_estacion, fk_fecha, fk_momento FROM temperatura),
seen AS (
  SELECT id_estacion, observed_at AS seen_at FROM validated JOIN stations ON raw = fk_estacion WHERE reason IS NULL
  UNION
  SELECT id_estacion, timezone('UTC', f.momento::DATE + regexp_replace(m.momento, '^24:', '00:')::TIME)
  FROM stored JOIN fecha f ON id_fecha = fk_fecha JOIN momentos m ON id_momento = fk_momento JOIN stations ON raw = stored.fk_estacion),
marks AS (
  SELECT id_estacion, seen_at, false AS ongoing FROM seen, period WHERE seen_at BETWEEN a AND b
  UNION ALL SELECT DISTINCT id_estacion, b, true FROM stations, period WHERE b IS NOT NULL),
gaps AS (
  SELECT id_estacion, coalesce(lag(seen_at) OVER (PARTITION BY id_estacion ORDER BY seen_at, ongoing), a) AS silent_from,
    seen_at AS silent_to, ongoing
  FROM marks, period)
SELECT id_estacion, nombre_estacion, silent_from, silent_to,
  (epoch_us(silent_to) - epoch_us(silent_from)) // 3600000000 AS silent_hours, ongoing
FROM gaps JOIN estacion USING (id_estacion) WHERE epoch_us(silent_to) - epoch_us(silent_from) > 24 * 3600000000
"""

_ATTRIBUTES = ["nombre_estacion", "latitud", "longitud", "altura", "provincia", "comuna", "region", "numero_region"]
_CHANGED = ", ".join(f"CASE WHEN n.{a} IS NOT NULL AND n.{a} IS DISTINCT FROM o.{a} THEN '{a}' END" for a in _ATTRIBUTES)

STATION_CHANGES_SQL = f"""
WITH {STATIONS_CTE.replace("p.feed = 'estaciones' AND ", "")},
newest AS (
  SELECT * FROM st WHERE NOT invalid
  QUALIFY row_number() OVER (PARTITION BY codigo_nacional ORDER BY fetched_at DESC, poll_name DESC, feature_pos DESC) = 1),
stored AS (
  SELECT * FROM estacion LEFT JOIN ubicacion_estacion ON id_ubicacion_estacion = fk_ubicacion_estacion
  LEFT JOIN jurisdiccion_estacion ON id_jurisdiccion_estacion = fk_jurisdiccion_estacion)
SELECT * FROM (
  SELECT o.id_estacion, o.codigo_nacional, {", ".join("n." + a for a in _ATTRIBUTES)},
    list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed
  FROM stored o JOIN newest n ON n.codigo_nacional = o.codigo_nacional)
WHERE len(changed) > 0
"""

_LEVEL = """(coalesce(temperatura > 30, false)::INTEGER + coalesce(humedad < 30, false)::INTEGER
    + coalesce(intensidad_del_viento > 30, false)::INTEGER)"""

FIRE_WEATHER_BULLETIN_SQL = f"""
WITH history AS ({READING_HISTORY_SQL}), placed AS (
  SELECT slot_time::DATE AS day, region, h.id_estacion, temperatura, humedad, intensidad_del_viento, {_LEVEL} AS level
  FROM history h LEFT JOIN estacion e ON e.id_estacion = h.id_estacion
  LEFT JOIN jurisdiccion_estacion ON id_jurisdiccion_estacion = fk_jurisdiccion_estacion),
ranked AS (SELECT *, max(level) OVER (PARTITION BY day, region) AS top FROM placed)
SELECT day, region, count(DISTINCT id_estacion) AS n_stations, max(temperatura), min(humedad), max(intensidad_del_viento),
  max(level), coalesce(list_sort(list(DISTINCT id_estacion) FILTER (WHERE level = top AND top > 0)), [])
FROM ranked GROUP BY day, region
"""

CONDITIONS_AT_INSTANTS_SQL = f"""{_PLACED}, {_KNOWN},
{_latest("vientos", "direccion_del_viento, intensidad_del_viento")},
{_latest("humedad", "humedad.humedad")},
{_latest("temperatura", "temperatura.temperatura")},
asked AS (
  SELECT DISTINCT s.id_estacion, momento::DATE + TIME '16:00:00' AS instant FROM stations s, fecha WHERE momento IS NOT NULL)
SELECT a.id_estacion, a.instant, direccion_del_viento, intensidad_del_viento, v.slot_time, h.humedad, h.slot_time,
  t.temperatura, t.slot_time
FROM asked a
ASOF LEFT JOIN vientos_rows v ON a.id_estacion = v.id_estacion AND a.instant >= v.slot_time
ASOF LEFT JOIN humedad_rows h ON a.id_estacion = h.id_estacion AND a.instant >= h.slot_time
ASOF LEFT JOIN temperatura_rows t ON a.id_estacion = t.id_estacion AND a.instant >= t.slot_time
"""


def _share(measure: str) -> str:
    known = f"CASE WHEN r.{measure} IS NOT NULL THEN count(h.{measure}) END"
    return ", ".join(f"count(*) FILTER (WHERE h.{measure} {sign} r.{measure}) / nullif({known}, 0)" for sign in ("<", "<="))


# The exact shares of lower and of lower or equal readings, between which an estimate should lie.
HISTORY_SHARES_SQL = f"""
WITH history AS (SELECT *, month(slot_time) % 12 // 3 AS season FROM ({READING_HISTORY_SQL})),
fed AS (SELECT *, month(timezone('UTC', observed_at)) % 12 // 3 AS season FROM ({NEW_READINGS_SQL}))
SELECT id, fk_estacion, observed_at, count(h.id_estacion) AS n_history, {_share("temperatura")}, {_share("humedad")},
  {_share("intensidad_del_viento")}
FROM fed r LEFT JOIN history h ON h.id_estacion = r.fk_estacion AND h.season = r.season
GROUP BY id, fk_estacion, observed_at, r.temperatura, r.humedad, r.intensidad_del_viento
"""

FIRE_ALERTS_SQL = f"""
WITH {validated_cte()}
SELECT fk_estacion AS id_estacion, observed_at, {_LEVEL} AS level, temperatura, humedad, intensidad_del_viento,
  poll_name, feature_pos
FROM validated WHERE reason IS NULL AND {_LEVEL} >= 2
QUALIFY row_number() OVER (PARTITION BY fk_estacion, observed_at ORDER BY landed_at, poll_name, feature_pos) = 1
"""

_NO_ROWS = ["fecha", "momentos", "ubicacion_estacion", "jurisdiccion_estacion", "vientos"]

# A store that starts empty, fed only by documents that can be read whole.
START_FROM_RESPONSES_SQL = f"""
WITH feed_polls AS (
  SELECT * REPLACE (timezone('UTC', strptime(poll_name[1:16], '%Y%m%dT%H%M%SZ')) AS fetched_at)
  FROM main.feed_polls WHERE http_status = 200),
once AS (SELECT DISTINCT poll_name, feature_pos, coordinates, properties FROM main.feed_features),
broken AS (
  SELECT poll_name FROM once WHERE properties IS NOT NULL
    AND NOT coalesce(CASE WHEN json_valid(properties) THEN json_type(properties) = 'OBJECT' END, false)),
feed_features AS (
  SELECT poll_name, row_number() OVER (PARTITION BY poll_name ORDER BY feature_pos) - 1 AS feature_pos, coordinates, properties
  FROM once WHERE poll_name NOT IN (SELECT poll_name FROM broken)),
{", ".join(f"{t} AS (SELECT * FROM main.{t} LIMIT 0)" for t in _NO_ROWS)},
loaded AS (SELECT * FROM (WITH estacion AS (SELECT * FROM main.estacion LIMIT 0) SELECT * FROM ({LOAD_STATIONS_SQL}))),
estacion AS (SELECT id_estacion, codigo_nacional FROM loaded)
SELECT * FROM ({NEW_READINGS_SQL})
"""

_POINTS = "['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSO', 'SO', 'OSO', 'O', 'ONO', 'NO', 'NNO']"

WIND_ROSE_SQL = f"""
WITH history AS ({READING_HISTORY_SQL}),
told AS (
  SELECT id_estacion, intensidad_del_viento AS speed, upper(trim(direccion_del_viento)) AS name,
    CASE WHEN regexp_full_match(name, '[+-]?[0-9]+([.][0-9]+)?(E[+-]?[0-9]+)?') THEN TRY_CAST(name AS DOUBLE) END AS degrees
  FROM history),
sectors AS (
  SELECT id_estacion, speed, CASE
    WHEN degrees IS NOT NULL THEN {_POINTS}[1 + floor((degrees - 360 * floor(degrees / 360) + 11.25) / 22.5)::BIGINT % 16]
    WHEN list_contains({_POINTS}, name) THEN name WHEN name = 'CALMA' THEN 'Calma' END AS sector
  FROM told)
SELECT id_estacion, sector, count(*) AS n_readings, count(*) / sum(count(*)) OVER (PARTITION BY id_estacion) AS share,
  avg(speed::DOUBLE) AS mean_speed, max(speed) AS max_speed
FROM sectors GROUP BY id_estacion, sector
"""

# All pairs of stations, which only a reference can afford.
DAILY_GAP_FILL_SQL = f"""
WITH history AS ({READING_HISTORY_SQL}), {_KNOWN},
known AS (
  SELECT DISTINCT s.id_estacion, latitud::DOUBLE AS lat, longitud::DOUBLE AS lon
  FROM stations s JOIN estacion e ON e.id_estacion = s.id_estacion
  LEFT JOIN ubicacion_estacion ON id_ubicacion_estacion = fk_ubicacion_estacion),
days AS (
  SELECT id_estacion, slot_time::DATE AS day, max(temperatura) AS temperatura, min(humedad) AS humedad,
    max(intensidad_del_viento) AS viento
  FROM history WHERE id_estacion IN (SELECT id_estacion FROM estacion) GROUP BY ALL),
own AS (
  SELECT id_estacion, day, 'temperatura' AS measure, temperatura AS value FROM days WHERE temperatura IS NOT NULL
  UNION ALL SELECT id_estacion, day, 'humedad', humedad FROM days WHERE humedad IS NOT NULL
  UNION ALL SELECT id_estacion, day, 'viento', viento FROM days WHERE viento IS NOT NULL),
pairs AS (
  SELECT a.id_estacion, b.id_estacion AS source_id, CASE
    WHEN a.id_estacion = b.id_estacion THEN 0 WHEN a.lat + a.lon + b.lat + b.lon IS NOT NULL THEN
    2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
      + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) END AS distance_km
  FROM known a, known b),
offers AS (
  SELECT p.id_estacion, day, measure, value, source_id, distance_km
  FROM pairs p JOIN own ON own.id_estacion = source_id WHERE distance_km IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id_estacion, day, measure
    ORDER BY p.id_estacion <> source_id, distance_km, source_id) = 1)
SELECT id_estacion, day, measure, value, source_id, distance_km
FROM known CROSS JOIN (SELECT DISTINCT day FROM days) CROSS JOIN (SELECT unnest(['temperatura', 'humedad', 'viento']) AS measure)
LEFT JOIN offers USING (id_estacion, day, measure)
"""
