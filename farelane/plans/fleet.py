"""Reports across both taxi types: file months, vendors, boroughs, stray rows, unknown zones.

The two trip tables keep their own schemas; ``trips_with_type`` stacks
just the columns a report needs, so each branch's Parquet scan reads only
those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import file_month, money_sum
from farelane.operators.joins import join_zone
from farelane.plans.common import zones
from farelane.sources.tables import trips_with_type, with_file_month


def monthly_trip_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per taxi type and file month, whatever the rows' timestamps."""
    per_file = trips_with_type(spark, data_dir, []).groupBy("taxi_type", "source_file").agg(
        F.count("*").alias("trips"))
    return (with_file_month(per_file).groupBy("taxi_type", "source_month")
            .agg(F.sum("trips").alias("trips")))


MONTHLY_TRIP_COUNTS_BY_TYPE_SQL = """
SELECT taxi_type, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month, COUNT(*) AS trips
FROM (SELECT 'yellow' AS taxi_type, source_file FROM yellow_trips
      UNION ALL SELECT 'green', source_file FROM green_trips)
GROUP BY 1, 2
"""


def vendor_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and exact revenue per taxi type, file month and vendor (null vendor is a group)."""
    per_file = (trips_with_type(spark, data_dir, ["VendorID", "total_amount"])
                .groupBy("taxi_type", "source_file", "VendorID")
                .agg(F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")))
    return (with_file_month(per_file).groupBy("taxi_type", "source_month", "VendorID")
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("double").alias("total_revenue")))


VENDOR_MONTH_COUNTS_SQL = """
SELECT taxi_type, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month, VendorID,
       COUNT(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue
FROM (SELECT 'yellow' AS taxi_type, source_file, VendorID, total_amount FROM yellow_trips
      UNION ALL SELECT 'green', source_file, VendorID, total_amount FROM green_trips)
GROUP BY 1, 2, 3
"""


def borough_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and exact revenue per taxi type, file month and pickup borough."""
    per_id = with_file_month(
        trips_with_type(spark, data_dir, ["PULocationID", "total_amount"])
        .groupBy("taxi_type", "source_file", "PULocationID")
        .agg(F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")))
    named = join_zone(per_id, zones(spark, data_dir), "PULocationID", "pickup", attributes=("Borough",))
    return (named.groupBy("taxi_type", "source_month", F.col("pickup_borough").alias("borough"))
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("double").alias("total_revenue")))


BOROUGH_REVENUE_BY_MONTH_SQL = """
SELECT taxi_type, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month, z.Borough AS borough,
       COUNT(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue
FROM (SELECT 'yellow' AS taxi_type, source_file, PULocationID, total_amount FROM yellow_trips
      UNION ALL SELECT 'green', source_file, PULocationID, total_amount FROM green_trips) t
JOIN zone_lookup z ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3
"""


def stray_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, rows whose pickup falls outside the file's month (null pickups too).

    Rows are first counted per (file, calendar month of the pickup), a cheap
    per-row truncation; whether a group is stray is then decided on those
    few groups by comparing its month with the month in the file name.
    """
    rows = trips_with_type(spark, data_dir, ["source_file", "pickup_datetime"]).withColumnRenamed(
        "pickup_datetime", "pickup")
    per_month = (rows.groupBy("source_file", F.date_trunc("month", "pickup").alias("pickup_month"))
                 .agg(F.count("*").alias("n"), F.min("pickup").alias("lo"), F.max("pickup").alias("hi")))
    file_start = F.to_timestamp_ntz(F.concat(file_month("source_file"), F.lit("-01 00:00:00")))
    stray = (F.col("pickup_month").isNull() | file_start.isNull()
             | (F.col("pickup_month").cast("timestamp_ntz") != file_start))
    return (per_month.groupBy("source_file")
            .agg(F.sum(F.when(stray, F.col("n")).otherwise(F.lit(0))).alias("stray_rows"),
                 F.sum("n").alias("rows"),
                 F.min(F.when(stray, F.col("lo"))).alias("earliest_pickup"),
                 F.max(F.when(stray, F.col("hi"))).alias("latest_pickup"))
            .where(F.col("stray_rows") > 0))


STRAY_MONTH_ROWS_SQL = """
WITH t AS (
  SELECT source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_trips),
b AS (
  SELECT *, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01 00:00:00' AS TIMESTAMP) AS ms FROM t),
s AS (SELECT *, (ms IS NULL OR pickup IS NULL OR pickup < ms OR pickup >= ms + INTERVAL 1 MONTH) AS stray FROM b)
SELECT source_file, COUNT(*) FILTER (WHERE stray) AS stray_rows, COUNT(*) AS rows,
       MIN(pickup) FILTER (WHERE stray) AS earliest_pickup, MAX(pickup) FILTER (WHERE stray) AS latest_pickup
FROM s GROUP BY 1 HAVING COUNT(*) FILTER (WHERE stray) > 0
"""


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip zone ids with no zone row (null ids included), per taxi type and role, with trip counts."""
    trips = trips_with_type(spark, data_dir, ["PULocationID", "DOLocationID"])
    per_pair = trips.groupBy("taxi_type", "PULocationID", "DOLocationID").agg(F.count("*").alias("trips"))
    roles = per_pair.select(
        "taxi_type", "trips",
        F.explode(F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")))).alias("r"))
    per_role = (roles.groupBy("taxi_type", F.col("r.role").alias("role"), F.col("r.location_id").alias("location_id"))
                .agg(F.sum("trips").alias("trips")))
    known = (zones(spark, data_dir).where(F.col("LocationID").isNotNull())
                              .select(F.col("LocationID").alias("location_id")))
    return per_role.join(known, "location_id", "left_anti").select("taxi_type", "role", "location_id", "trips")


UNMATCHED_ZONE_IDS_SQL = """
WITH t AS (
  SELECT 'yellow' AS taxi_type, PULocationID, DOLocationID FROM yellow_trips
  UNION ALL SELECT 'green', PULocationID, DOLocationID FROM green_trips),
r AS (SELECT taxi_type, 'pickup' AS role, PULocationID AS location_id FROM t
      UNION ALL SELECT taxi_type, 'dropoff', DOLocationID FROM t)
SELECT taxi_type, role, location_id, COUNT(*) AS trips FROM r
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY 1, 2, 3
"""
