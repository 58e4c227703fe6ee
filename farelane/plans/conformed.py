"""Conformed trip tables: zone-enriched yellow trips and one table for both taxi types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import file_month
from farelane.operators.joins import join_zone
from farelane.plans.common import yellow, zones
from farelane.session import work_dir
from farelane.sinks.tables import write_parquet
from farelane.sources.tables import TRIP_TIME_COLUMNS, read_table

UNIFIED_COLUMNS = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                   "passenger_count", "trip_distance", "RatecodeID", "payment_type", "fare_amount",
                   "tip_amount", "total_amount", "congestion_surcharge"]


def enrich_with_zones(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Add pickup and drop-off zone names and boroughs; trips with unknown zones keep nulls.

    Two left joins against the size-checked, broadcast zone table: the trips
    are streamed through without a shuffle, whatever their zone skew.
    """
    attrs = ("Zone", "Borough")
    out = join_zone(trips, zone_table, "PULocationID", "pickup", attrs, how="left")
    out = join_zone(out, zone_table, "DOLocationID", "dropoff", attrs, how="left")
    return out.select(*[F.col(f"`{c}`") for c in trips.columns], "pickup_zone", "pickup_borough",
                      "dropoff_zone", "dropoff_borough")


def enrich_trips_with_zones(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every yellow trip with its zone names and boroughs; return the written table."""
    target = target or work_dir(spark, "yellow_trips_enriched")
    return write_parquet(enrich_with_zones(yellow(spark, data_dir), zones(spark, data_dir)), target)


ENRICH_TRIPS_WITH_ZONES_SQL = """
SELECT t.*, pz.Zone AS pickup_zone, pz.Borough AS pickup_borough,
       dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough
FROM yellow_trips t
LEFT JOIN zone_lookup pz ON t.PULocationID = pz.LocationID
LEFT JOIN zone_lookup dz ON t.DOLocationID = dz.LocationID
"""


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green trips with common column names, a taxi type and the file month."""
    parts = []
    for taxi in ("yellow", "green"):
        pickup, dropoff = TRIP_TIME_COLUMNS[taxi]
        names = {"pickup_datetime": pickup, "dropoff_datetime": dropoff}
        trips = read_table(spark, data_dir, f"{taxi}_trips")
        parts.append(trips.select(F.lit(taxi).alias("taxi_type"),
                                  *[F.col(names.get(c, c)).alias(c) for c in UNIFIED_COLUMNS],
                                  file_month("source_file").alias("source_month")))
    return parts[0].unionByName(parts[1])


def unify_trip_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the unified table partitioned by taxi type and file month; return the written table."""
    target = target or work_dir(spark, "trips_unified")
    written = write_parquet(unified_trips(spark, data_dir), target, partition_by=["taxi_type", "source_month"])
    return written.select("taxi_type", *UNIFIED_COLUMNS, "source_month")


UNIFY_TRIP_TABLES_SQL = """
SELECT 'yellow' AS taxi_type, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance,
       RatecodeID, payment_type, fare_amount, tip_amount, total_amount, congestion_surcharge,
       regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month
FROM yellow_trips
UNION ALL
SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, RatecodeID, payment_type, fare_amount, tip_amount, total_amount,
       congestion_surcharge, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)
FROM green_trips
"""
