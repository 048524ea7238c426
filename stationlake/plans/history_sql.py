"""Reference SQL (DuckDB) for the reading history and the forecast check."""

from __future__ import annotations

_PLACED = """
WITH code AS (SELECT codigo_nacional, min(id_estacion) AS low FROM estacion GROUP BY codigo_nacional),
known AS (SELECT id_estacion AS raw, low FROM estacion JOIN code USING (codigo_nacional)),
times AS (
  SELECT id_fecha, id_momento, f.momento::DATE + regexp_replace(m.momento, '^24:', '00:')::TIME AS slot_time
  FROM fecha f, momentos m)
"""


def _latest(table: str, columns: str) -> str:
    return f"""{table}_rows AS (
  SELECT ifnull(low, fk_estacion) AS id_estacion, slot_time, {columns}
  FROM {table} JOIN times ON id_fecha = fk_fecha AND id_momento = fk_momento LEFT JOIN known ON raw = fk_estacion
  WHERE fk_estacion IS NOT NULL AND slot_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ifnull(low, fk_estacion), slot_time ORDER BY id DESC) = 1)"""


_WIND = (
    "intensidad_viento_maximo_6h, intensidad_viento_maximo_hoy, intensidad_viento_maximo_manana, "
    "direccion_del_viento, intensidad_del_viento"
)
_DAMP = "humedad, humedad_6h, humedad_minima_hoy, humedad_minima_manana"
_HEAT = "temperatura, temperatura_6h, temperatura_maxima_hoy, temperatura_maxima_manana"

READING_HISTORY_SQL = f"""{_PLACED},
{_latest("vientos", _WIND)},
{_latest("humedad", _DAMP)},
{_latest("temperatura", _HEAT)}
SELECT id_estacion, slot_time, {_WIND}, {_DAMP}, {_HEAT}
FROM vientos_rows FULL JOIN humedad_rows USING (id_estacion, slot_time)
FULL JOIN temperatura_rows USING (id_estacion, slot_time)
"""


def _errors(measure: str, forecast: str, measured: str) -> str:
    return f"""
SELECT said.id_estacion, '{measure}' AS measure, said.forecast::DOUBLE - seen.measured AS error
FROM (SELECT id_estacion, slot_time::DATE AS day, arg_max({forecast}, slot_time) AS forecast
      FROM history WHERE {forecast} IS NOT NULL GROUP BY ALL) said
JOIN (SELECT id_estacion, slot_time::DATE AS day, ({measured})::DOUBLE AS measured
      FROM history GROUP BY id_estacion, slot_time::DATE) seen
  ON seen.id_estacion = said.id_estacion AND seen.day = said.day + 1 AND measured IS NOT NULL"""


FORECAST_CHECK_SQL = f"""
WITH history AS ({READING_HISTORY_SQL}), errors AS (
{_errors("temperatura", "temperatura_maxima_manana", "max(temperatura)")} UNION ALL
{_errors("humedad", "humedad_minima_manana", "min(humedad)")} UNION ALL
{_errors("viento", "intensidad_viento_maximo_manana", "max(intensidad_del_viento)")})
SELECT id_estacion, measure, count(*) AS n_days, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM errors GROUP BY ALL
"""
