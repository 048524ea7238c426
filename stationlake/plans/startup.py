"""Starting a store from nothing but the service's saved responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import materialize, prepare
from ..sources import feed, responses, store
from . import ingest, stations

BATCH = "responses"


def start_from_responses(spark: SparkSession, saved: str, store_root: str) -> DataFrame:
    """Create a store at ``store_root``, load its stations and ingest every reading poll; returns the new readings.

    ``saved`` has one folder of response files for each feed. Stations come
    from ``estaciones`` and readings from ``lecturas``. A file that cannot be
    read gives one reject and no features; a reading poll still creates its
    day. A folder that already holds a store is refused.
    """
    prepare(spark)
    documents = [responses.read_responses(spark, f"{saved}/{name}", name) for name in (feed.STATION_FEED, feed.READING_FEED)]
    # Files are parsed once; whatever follows reads columns.
    documents = materialize(documents[0].unionByName(documents[1]), "responses")
    unnamed = documents.where("fetched_at is null").select("poll_name").limit(5).collect()
    if unnamed:
        raise ValueError(f"response files must be named after their fetch time: {', '.join(r[0] for r in unnamed)}")
    polls, features = feed.documents_to_tables(documents)
    store.create_store(spark, store_root)

    tables = store.read_store(spark, store_root, ["estacion", "ubicacion_estacion", "jurisdiccion_estacion"])
    load = stations.plan_station_load(polls, features, *tables.values())
    load.rejects = load.rejects.unionByName(responses.unreadable(polls, feed.STATION_FEED))
    stations.commit_station_load(load, store_root)

    tables = store.read_store(spark, store_root, ["fecha", "momentos", "estacion"])
    plan = ingest.plan_ingest(polls, features, *tables.values(), store.stored_max_ids(spark, store_root))
    plan.rejects = plan.rejects.unionByName(responses.unreadable(polls, feed.READING_FEED))
    ingest.commit(plan, store_root, BATCH)
    return plan.readings
