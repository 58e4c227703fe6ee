"""Deduplication, quarantine and the conformed tables keep every row accounted for."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farelane.plans import conformed, quality
from farelane.plans.common import yellow, zones
from tests.conftest import assert_same, data_dir, duck


def test_dedupe_is_idempotent(spark, scratch):
    path = data_dir("odd")
    once = quality.dedupe_trips(spark, path, os.path.join(scratch, "once"))
    twice = quality.write_parquet(quality.distinct_rows(once), os.path.join(scratch, "twice"))
    assert once.count() == twice.count() == yellow(spark, path).distinct().count()
    assert once.count() < yellow(spark, path).count()


def test_dedupe_treats_negative_zero_and_nulls_as_equal(spark):
    df = spark.createDataFrame([(0.0, None), (-0.0, None), (1.0, "a")], "x double, y string")
    assert quality.distinct_rows(df).count() == 2


def test_quarantine_splits_every_row(spark, scratch):
    path = data_dir("odd")
    valid, quarantine = quality.split_valid_and_quarantine(
        spark, yellow(spark, path), zones(spark, path), os.path.join(scratch, "q"))
    assert valid.count() + quarantine.count() == yellow(spark, path).count()
    assert set(valid.columns) == set(yellow(spark, path).columns)
    reasons = {r[0] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= set(quality.QUARANTINE_REASONS)
    assert_same(quarantine.select(*yellow(spark, path).columns, "reason"), duck(path),
                quality.QUARANTINE_INVALID_TRIPS_SQL)


def test_quarantine_rule_order(spark):
    # Made-up rows, each breaking a different first rule.
    rows = [("2024-03-02 10:00:00", "2024-03-02 09:00:00", -5.0, 999, "yellow_tripdata_2024-03.parquet"),
            ("2024-02-29 10:00:00", "2024-02-29 11:00:00", -5.0, 999, "yellow_tripdata_2024-03.parquet"),
            ("2024-03-02 10:00:00", "2024-03-02 11:00:00", -5.0, 999, "yellow_tripdata_2024-03.parquet"),
            ("2024-03-02 10:00:00", "2024-03-02 11:00:00", 5.0, 999, "yellow_tripdata_2024-03.parquet"),
            ("2024-03-02 10:00:00", "2024-03-02 11:00:00", 5.0, 1, "yellow_tripdata_2024-03.parquet"),
            (None, "2024-03-02 11:00:00", 5.0, 1, "yellow_tripdata_2024-03.parquet")]
    trips = spark.createDataFrame(rows, "p string, d string, total_amount double, PULocationID long, "
                                        "source_file string").select(
        F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("d").cast("timestamp_ntz").alias("tpep_dropoff_datetime"), "total_amount", "PULocationID",
        F.lit(1).cast("long").alias("DOLocationID"), "source_file")
    zone_table = spark.createDataFrame([(1, "Zone A")], "LocationID long, Zone string")
    got = [r["reason"] for r in quality.quarantine_reason(trips, zone_table).collect()]
    assert got == ["dropoff_before_pickup", "outside_file_month", "negative_total", "unknown_zone", None,
                   "dropoff_before_pickup"]


def test_enriched_rows_keep_unknown_zones(spark, scratch):
    path = data_dir("odd")
    enriched = conformed.enrich_trips_with_zones(spark, path, os.path.join(scratch, "e"))
    assert enriched.count() == yellow(spark, path).count()
    assert_same(enriched, duck(path), conformed.ENRICH_TRIPS_WITH_ZONES_SQL)


def test_unified_table_is_partitioned(spark, scratch):
    path = data_dir("odd")
    target = os.path.join(scratch, "u")
    unified = conformed.unify_trip_tables(spark, path, target)
    assert {d for d in os.listdir(target) if d.startswith("taxi_type=")} == {"taxi_type=green", "taxi_type=yellow"}
    assert all(d.startswith("source_month=") for d in os.listdir(os.path.join(target, "taxi_type=green"))
               if not d.startswith("."))
    assert_same(unified, duck(path), conformed.UNIFY_TRIP_TABLES_SQL)
