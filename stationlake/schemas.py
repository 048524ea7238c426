"""Declared schemas of the feed and of the store.

Column names are those of the operational database the store was exported
from (Spanish); they are kept verbatim so existing consumers keep working.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
F32 = T.FloatType()
S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FECHA = _struct(("id_fecha", L), ("momento", T.TimestampNTZType()))
MOMENTOS = _struct(("id_momento", L), ("fk_estacion", L), ("fk_fecha", L), ("momento", S))
UBICACION = _struct(("id_ubicacion_estacion", L), ("latitud", F32), ("longitud", F32), ("altura", I))
JURISDICCION = _struct(
    ("id_jurisdiccion_estacion", L), ("provincia", S), ("comuna", S), ("region", S), ("numero_region", I)
)
ESTACION = _struct(
    ("id_estacion", L),
    ("fk_ubicacion_estacion", L),
    ("fk_jurisdiccion_estacion", L),
    ("codigo_nacional", I),
    ("nombre_estacion", S),
)
FACT_KEYS = (("id", L), ("fk_momento", L), ("fk_fecha", L), ("fk_estacion", L))
VIENTOS = _struct(
    *FACT_KEYS,
    ("intensidad_viento_maximo_6h", F32),
    ("intensidad_viento_maximo_hoy", F32),
    ("intensidad_viento_maximo_manana", F32),
    ("direccion_del_viento", S),
    ("intensidad_del_viento", F32),
)
HUMEDAD = _struct(
    *FACT_KEYS,
    ("humedad", F32),
    ("humedad_6h", F32),
    ("humedad_minima_hoy", F32),
    ("humedad_minima_manana", F32),
)
TEMPERATURA = _struct(
    *FACT_KEYS,
    ("temperatura", F32),
    ("temperatura_6h", F32),
    ("temperatura_maxima_hoy", F32),
    ("temperatura_maxima_manana", F32),
)

# The eight store tables, in creation order (parents before children where
# it matters for resets, see RESET_ORDER).
STORE = {
    "fecha": FECHA,
    "momentos": MOMENTOS,
    "ubicacion_estacion": UBICACION,
    "jurisdiccion_estacion": JURISDICCION,
    "estacion": ESTACION,
    "vientos": VIENTOS,
    "humedad": HUMEDAD,
    "temperatura": TEMPERATURA,
}

# Children before parents: facts, then slots, then stations, days and the
# station's two parents.
RESET_ORDER = [
    "vientos",
    "humedad",
    "temperatura",
    "momentos",
    "estacion",
    "fecha",
    "jurisdiccion_estacion",
    "ubicacion_estacion",
]

# The thirteen foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("momentos", "fk_estacion", "estacion", "id_estacion"),
    ("momentos", "fk_fecha", "fecha", "id_fecha"),
    ("estacion", "fk_ubicacion_estacion", "ubicacion_estacion", "id_ubicacion_estacion"),
    ("estacion", "fk_jurisdiccion_estacion", "jurisdiccion_estacion", "id_jurisdiccion_estacion"),
    ("vientos", "fk_momento", "momentos", "id_momento"),
    ("vientos", "fk_fecha", "fecha", "id_fecha"),
    ("vientos", "fk_estacion", "estacion", "id_estacion"),
    ("humedad", "fk_momento", "momentos", "id_momento"),
    ("humedad", "fk_fecha", "fecha", "id_fecha"),
    ("humedad", "fk_estacion", "estacion", "id_estacion"),
    ("temperatura", "fk_momento", "momentos", "id_momento"),
    ("temperatura", "fk_fecha", "fecha", "id_fecha"),
    ("temperatura", "fk_estacion", "estacion", "id_estacion"),
]

# Feed tables as landed: the fetch log and one row per feature.
FEED_POLLS = _struct(
    ("poll_name", S),
    ("feed", S),
    ("fetched_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
    ("http_status", I),
    ("size_bytes", L),
    ("complete", T.BooleanType()),
)
FEED_FEATURES = _struct(
    ("poll_name", S),
    ("feature_pos", L),
    ("coordinates", T.ArrayType(S)),
    ("properties", S),
)

# One landed poll as a document: the fetch log row with its features nested.
FEATURE_ITEM = _struct(("feature_pos", L), ("coordinates", T.ArrayType(S)), ("properties", S))
POLL_DOCUMENT = _struct(
    ("poll_name", S),
    ("feed", S),
    ("fetched_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
    ("http_status", I),
    ("size_bytes", L),
    ("complete", T.BooleanType()),
    ("features", T.ArrayType(FEATURE_ITEM)),
)

REJECTS = _struct(
    ("poll_name", S),
    ("feature_pos", L),
    ("fetched_at", T.TimestampType()),
    ("reason", S),
    ("raw", S),
    ("batch_id", S),
)

# Measurement keys of a reading feature and the store columns they feed.
WIND_FIELDS = [
    ("intensidadVientoMaximo6h", "intensidad_viento_maximo_6h"),
    ("intensidadVientoMaximoHoy", "intensidad_viento_maximo_hoy"),
    ("intensidadVientoMaximoManana", "intensidad_viento_maximo_manana"),
    ("direccionDelViento", "direccion_del_viento"),
    ("intensidadDelViento", "intensidad_del_viento"),
]
HUMIDITY_FIELDS = [
    ("humedad", "humedad"),
    ("humedad6h", "humedad_6h"),
    ("humedadMinimaHoy", "humedad_minima_hoy"),
    ("humedadMinimaManana", "humedad_minima_manana"),
]
TEMPERATURE_FIELDS = [
    ("temperatura", "temperatura"),
    ("temperatura6h", "temperatura_6h"),
    ("temperaturaMaximaHoy", "temperatura_maxima_hoy"),
    ("temperaturaMaximaManana", "temperatura_maxima_manana"),
]
MEASUREMENT_FIELDS = TEMPERATURE_FIELDS + HUMIDITY_FIELDS + WIND_FIELDS
DIRECTION_KEY = "direccionDelViento"
NUMERIC_MEASUREMENT_KEYS = [k for k, _ in MEASUREMENT_FIELDS if k != DIRECTION_KEY]

# Longest text the store's VARCHAR(50) columns accept.
MAX_TEXT = 50

READING_COLUMNS = (
    ["id", "fk_momento", "fk_fecha", "fk_estacion"]
    + [c for _, c in WIND_FIELDS]
    + [c for _, c in HUMIDITY_FIELDS]
    + [c for _, c in TEMPERATURE_FIELDS]
    + ["observed_at", "fetched_at", "poll_name", "feature_pos"]
)

# The full reading row the ingest produces: store keys and measurements plus
# where the reading came from. Kept as the lake's wide reading table.
READINGS = _struct(
    *FACT_KEYS,
    *[(f.name, f.dataType) for f in VIENTOS.fields[4:]],
    *[(f.name, f.dataType) for f in HUMEDAD.fields[4:]],
    *[(f.name, f.dataType) for f in TEMPERATURA.fields[4:]],
    ("observed_at", T.TimestampType()),
    ("fetched_at", T.TimestampType()),
    ("poll_name", S),
    ("feature_pos", L),
)
