"""Boundaries, ties, shared zone names, unknown ids and null ordering of the green-trip questions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farelane.plans import green_questions as G

# Made-up trips around the November 2025 boundaries; row 9 has no pickup time.
TRIPS = [
    ("2025-10-31 23:59:59", 1, 2, 0.5, 10.0, 90.0),
    ("2025-11-01 00:00:00", 1, 2, 1.0, 10.0, 2.0),
    ("2025-11-18 08:00:00", 1, 4, 100.0, 30.0, 5.0),
    ("2025-11-18 09:00:00", 2, 1, 12.5, 20.0, 1.0),
    ("2025-11-18 23:59:59", 3, 1, 1.01, 20.0, 1.0),
    ("2025-11-18 10:00:00", 99, 1, 0.0, 500.0, 0.0),
    ("2025-11-20 10:00:00", 1, 5, 12.5, 9.0, None),
    ("2025-12-01 00:00:00", 1, 2, 0.5, 10.0, 80.0),
    (None, 1, 2, 0.5, 10.0, 70.0),
]
# Made-up zones: ids 2 and 3 share a name, id 99 has no row.
ZONES = [(1, "Alpha"), (2, "Beta"), (3, "Beta"), (4, "Gamma"), (5, "Delta")]


@pytest.fixture()
def folder(spark, scratch):
    trips = spark.createDataFrame(
        TRIPS, "p string, PULocationID long, DOLocationID long, trip_distance double, total_amount double, "
               "tip_amount double").select(
        F.col("p").cast("timestamp_ntz").alias("lpep_pickup_datetime"), "PULocationID", "DOLocationID",
        "trip_distance", "total_amount", "tip_amount", F.lit("green_tripdata_2025-11.parquet").alias("source_file"))
    trips.write.parquet(os.path.join(scratch, "green_trips.parquet"))
    spark.createDataFrame(ZONES, "LocationID long, Zone string").write.parquet(
        os.path.join(scratch, "zone_lookup.parquet"))
    return scratch


def test_short_trip_count_boundaries(spark, folder):
    assert G.short_trip_count(spark, folder).first()["trips"] == 2


def test_longest_trip_day_tie_goes_to_earlier_day(spark, folder):
    row = G.longest_trip_day(spark, folder).first()
    assert (row["pickup_day"], row["max_trip_distance"]) == (dt.date(2025, 11, 18), 12.5)


def test_top_revenue_zone_merges_shared_names(spark, folder):
    row = G.top_revenue_zone(spark, folder).first()
    assert (row["pickup_zone"], row["total_revenue"]) == ("Beta", 40.0)


def test_top_tip_dropoff_zone_puts_null_maximum_first(spark, folder):
    rows = G.top_tip_dropoff_zone(spark, folder, pickup_zone_id=1).collect()
    assert [(r["dropoff_zone"], r["max_tip"]) for r in rows] == [("Delta", None)]
    pairs = {(r["pickup_zone"], r["dropoff_zone"]): r["max_tip"]
             for r in G.max_tip_by_zone_pair(spark, folder).collect()}
    assert pairs[("Alpha", "Gamma")] == 5.0 and pairs[("Alpha", "Delta")] is None
