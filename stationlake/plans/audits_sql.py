"""Reference SQL (DuckDB) for the integrity reports over the store."""

from __future__ import annotations

from .. import schemas


def _first(name: str) -> str:
    return schemas.STORE[name].fields[0].name


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({_first(t)} AS VARCHAR) AS key_value, count(*) AS n_rows
FROM {t} GROUP BY {_first(t)} HAVING {_first(t)} IS NULL OR count(*) > 1"""
    for t in schemas.STORE
)

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{fk}' AS fk_column, c.{_first(c)} AS child_id, c.{fk} AS fk_value
FROM {c} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{pk} = c.{fk})"""
    for c, fk, p, pk in schemas.FOREIGN_KEYS
)

STORE_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT 'primary_key' AS "check", '{t}' AS table_name, '{_first(t)}' AS column_name,
  COALESCE((SELECT sum(n) FROM (SELECT {_first(t)} AS k, count(*) AS n FROM {t} GROUP BY 1)
            WHERE k IS NULL OR n > 1), 0)::BIGINT AS bad_rows"""
        for t in schemas.STORE
    ]
    + [
        f"""SELECT 'foreign_key', '{c}', '{fk}',
  (SELECT count(*) FROM {c} c WHERE c.{fk} IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{pk} = c.{fk}))::BIGINT"""
        for c, fk, p, pk in schemas.FOREIGN_KEYS
    ]
)

STATION_CODE_DUPLICATES_SQL = """
SELECT codigo_nacional, count(*) AS n_stations, list(id_estacion ORDER BY id_estacion) AS station_ids,
  min(id_estacion) AS kept_id
FROM estacion WHERE codigo_nacional IS NOT NULL GROUP BY codigo_nacional HAVING count(*) > 1
"""

REPEATED_READINGS_SQL = """
SELECT fk_estacion, fk_momento, count(*) AS n_rows, list(id ORDER BY id) AS ids,
  count(DISTINCT (fk_fecha, intensidad_viento_maximo_6h, intensidad_viento_maximo_hoy,
                  intensidad_viento_maximo_manana, direccion_del_viento, intensidad_del_viento)) = 1 AS identical
FROM vientos WHERE fk_estacion IS NOT NULL AND fk_momento IS NOT NULL
GROUP BY fk_estacion, fk_momento HAVING count(*) > 1
"""
