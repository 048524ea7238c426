"""Wind directions as the feed writes them, in degrees or by name."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationlake.plans.fire_weather import wind_sector


def test_wind_sectors(spark):
    expected = {
        "0": "N", "360": "N", "11.25": "NNE", "11.2": "N", "348.75": "N", "-90": "O", "765": "NE", " 180 ": "S",
        "nno": "NNO", " Sso ": "SSO", "CALMA": "Calma", "W": None, "": None, "90 grados": None, None: None,
    }
    rows = spark.createDataFrame([(d,) for d in expected], "d string").select("d", wind_sector(F.col("d")).alias("s")).collect()
    assert {r["d"]: r["s"] for r in rows} == expected
