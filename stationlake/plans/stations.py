"""Station load: the station feed normalised into locations, jurisdictions and stations.

Each accepted station-load feature adds one location row, one jurisdiction
row (places are not deduplicated) and one station row pointing at both.
Ids continue each table's stored maximum in arrival order
``(fetched_at, poll_name, feature_pos)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import coords as C
from ..operators.keys import sequence
from ..session import materialize, prepare
from ..sources import feed, store
from .feed_queries import station_attributes

LOAD_COLUMNS = [
    "id_estacion",
    "id_ubicacion_estacion",
    "id_jurisdiccion_estacion",
    "codigo_nacional",
    "nombre_estacion",
    "latitud",
    "longitud",
    "altura",
    "provincia",
    "comuna",
    "region",
    "numero_region",
]
# Columns of the record of features already dealt with by a load.
LOADED = "poll_name string, feature_pos long"


@dataclass
class StationLoad:
    stations: DataFrame  # LOAD_COLUMNS, one row per added station
    rejects: DataFrame  # poll_name, feature_pos, fetched_at, reason, raw
    features: DataFrame  # poll_name, feature_pos of every feature looked at


def reject_reason() -> F.Column:
    """First failing rule of a station-load feature, NULL when it loads."""
    too_long = F.lit(False)
    for c in ["nombre_estacion", "provincia", "comuna", "region"]:
        too_long = too_long | F.coalesce(F.length(c) > 50, F.lit(False))
    return (
        F.when(~F.col("props_ok"), F.lit("bad_json"))
        .when(too_long, F.lit("too_long"))
        .when(
            F.coalesce(
                C.coordinate_invalid(F.col("coordinates"), 0) | C.coordinate_invalid(F.col("coordinates"), 1),
                F.lit(False),
            ),
            F.lit("bad_coordinate"),
        )
        .when(F.col("invalid"), F.lit("bad_integer"))
    )


def plan_station_load(
    polls: DataFrame,
    features: DataFrame,
    estacion: DataFrame,
    ubicacion: DataFrame,
    jurisdiccion: DataFrame,
    skip_existing: bool = False,
    loaded: DataFrame | None = None,
) -> StationLoad:
    """Plan the station load.

    Features listed in ``loaded`` (poll and position) were dealt with by an
    earlier load and are left out, whether they have a code or not.

    With ``skip_existing`` a feature whose code is already stored is
    skipped, and so is a later feature repeating a code added in the same
    run (the first in arrival order wins); features without a code are
    always added. The first-per-code rule is an aggregate of each code's
    earliest arrival rank joined back, so a code repeated many times is
    combined map-side rather than sorted in one task.
    """
    # Written once before the accepted/rejected split: a filter on the derived
    # ``invalid`` flag would otherwise be pushed below the poll join and the
    # deduplication, re-parsing every feature's JSON once per reference.
    attrs = materialize(station_attributes(feed.station_features(polls, features)), "station-features")
    if loaded is not None:
        attrs = attrs.join(loaded, ["poll_name", "feature_pos"], "left_anti")
    accepted = attrs.where(~F.col("invalid"))
    rejects = attrs.where(F.col("invalid")).select(
        "poll_name", "feature_pos", "fetched_at", reject_reason().alias("reason"), F.col("properties").alias("raw")
    )
    numbered = sequence(accepted, ["fetched_at", "poll_name"], "feature_pos", out_col="arrival")
    if skip_existing:
        stored = estacion.where(F.col("codigo_nacional").isNotNull()).select("codigo_nacional").distinct()
        fresh = numbered.join(stored, "codigo_nacional", "left_anti")
        firsts = (
            fresh.where(F.col("codigo_nacional").isNotNull())
            .groupBy("codigo_nacional")
            .agg(F.min("arrival").alias("arrival"))
        )
        kept = fresh.where(F.col("codigo_nacional").isNull()).unionByName(
            fresh.join(firsts, ["codigo_nacional", "arrival"], "left_semi")
        )
        numbered = sequence(kept.drop("seq"), [], "arrival")
    else:
        numbered = numbered.withColumn("seq", F.col("arrival"))
    m_est = store.max_id(estacion, "id_estacion")
    m_ubi = store.max_id(ubicacion, "id_ubicacion_estacion")
    m_jur = store.max_id(jurisdiccion, "id_jurisdiccion_estacion")
    rank = F.col("seq")
    stations = numbered.select(
        (rank + F.lit(m_est)).cast("long").alias("id_estacion"),
        (rank + F.lit(m_ubi)).cast("long").alias("id_ubicacion_estacion"),
        (rank + F.lit(m_jur)).cast("long").alias("id_jurisdiccion_estacion"),
        *LOAD_COLUMNS[3:],
    )
    return StationLoad(stations=stations, rejects=rejects, features=attrs.select("poll_name", "feature_pos"))


def _load_from(spark: SparkSession, feed_root: str, store_root: str, skip_existing: bool) -> StationLoad:
    prepare(spark)
    s = store.read_store(spark, store_root, ["estacion", "ubicacion_estacion", "jurisdiccion_estacion"])
    loaded = None
    if skip_existing:
        try:
            loaded = spark.read.schema(LOADED).parquet(store.table_path(store_root, store.LOADED_TABLE)).distinct()
        except AnalysisException:
            pass  # no load has been recorded yet
    return plan_station_load(
        feed.read_polls(spark, feed_root),
        feed.read_features(spark, feed_root),
        s["estacion"],
        s["ubicacion_estacion"],
        s["jurisdiccion_estacion"],
        skip_existing=skip_existing,
        loaded=loaded,
    )


def commit_station_load(load: StationLoad, store_root: str) -> DataFrame:
    """Append locations, then jurisdictions, then stations pointing at both; write rejects.

    The planned rows are checkpointed first, so the appends do not re-read
    the tables they extend. The features looked at are recorded last, for
    later loads to skip.
    """
    rows = materialize(load.stations, "stations")
    features = materialize(load.features, "station-features")
    rejects = materialize(load.rejects, "station-rejects")
    store.append_rows(
        rows.select(F.col("id_ubicacion_estacion"), "latitud", "longitud", "altura"), store_root, "ubicacion_estacion"
    )
    store.append_rows(
        rows.select("id_jurisdiccion_estacion", "provincia", "comuna", "region", "numero_region"),
        store_root,
        "jurisdiccion_estacion",
    )
    store.append_rows(
        rows.select(
            "id_estacion",
            F.col("id_ubicacion_estacion").alias("fk_ubicacion_estacion"),
            F.col("id_jurisdiccion_estacion").alias("fk_jurisdiccion_estacion"),
            "codigo_nacional",
            "nombre_estacion",
        ),
        store_root,
        "estacion",
    )
    rejects.write.mode("append").parquet(store.table_path(store_root, store.STATION_REJECTS_TABLE))
    features.write.mode("append").parquet(store.table_path(store_root, store.LOADED_TABLE))
    return rows


def load_into(spark: SparkSession, feed_root: str, store_root: str, skip_existing: bool = False) -> DataFrame:
    """Run the station load from the feed at ``feed_root`` into the store at ``store_root``."""
    return commit_station_load(_load_from(spark, feed_root, store_root, skip_existing), store_root)


def load_stations(spark: SparkSession, root: str) -> DataFrame:
    """The stations a full load of the station feed adds, with their location and jurisdiction."""
    return _load_from(spark, root, root, skip_existing=False).stations


def load_new_stations(spark: SparkSession, root: str) -> DataFrame:
    """The stations a load adds when codes already stored, or already added, are skipped."""
    return _load_from(spark, root, root, skip_existing=True).stations
