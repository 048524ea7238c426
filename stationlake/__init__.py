"""Weather-station analytics on Spark.

The library turns landed GeoJSON feed documents of a weather-station network
into a normalised store (days, time-of-day slots, stations with their
locations and jurisdictions, and wind, humidity and temperature readings) and
answers questions about it as lazy DataFrames.

Layout:

* ``functions``  -- column expressions (JSON property access, falsy rule, casts,
  time parsing and formatting, coordinates, defaults).
* ``sources``    -- reading and writing the feed and the store.
* ``operators``  -- DataFrame-to-DataFrame building blocks (projections,
  validation, key assignment, joins, windows, audits).
* ``plans``      -- end-to-end jobs: station load, reading ingest and the
  published queries, each as a function of ``(spark, root)``.
* ``streaming``  -- the reading ingest as a Structured Streaming query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
