"""Reports over the yellow trip table.

Every report aggregates the fact table first and joins the zone dimension
afterwards, on the aggregated rows: the shuffle carries one partial
aggregate per (task, key) rather than raw trips, and a hot pickup zone is
collapsed map-side instead of landing in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.columns import file_month, money_sum, to_day
from farelane.operators.joins import join_zone
from farelane.operators.topk import top_k
from farelane.plans.common import yellow, zones

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, exact revenue and longest distance per pickup day, stray months included."""
    return (yellow(spark, data_dir)
            .groupBy(to_day(PICKUP).alias("pickup_day"))
            .agg(F.count("*").alias("trips"),
                 money_sum("total_amount").cast("double").alias("total_revenue"),
                 F.max("trip_distance").alias("max_trip_distance")))


DAILY_TRIP_SUMMARY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
       MAX(trip_distance) AS max_trip_distance
FROM yellow_trips GROUP BY 1
"""


def zone_revenue_by_pickup(trips: DataFrame, zone_table: DataFrame, keys: list[str],
                           derived: dict | None = None) -> DataFrame:
    """Trips and exact revenue per ``keys`` and pickup zone name.

    Aggregates by ``keys`` and ``PULocationID`` first, then names the ids and
    re-aggregates by name, so ids sharing a name merge and unknown ids drop.
    ``derived`` maps output names to expressions over ``keys``; they are
    computed on the aggregated rows (not per trip) and replace ``keys``.
    """
    per_id = (trips.groupBy(*keys, "PULocationID")
              .agg(F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")))
    group = keys
    if derived:
        per_id = per_id.select(*[e.alias(n) for n, e in derived.items()], "PULocationID", "trips", "revenue")
        group = list(derived)
    named = join_zone(per_id, zone_table, "PULocationID", "pickup")
    return (named.groupBy(*group, F.col("pickup_zone"))
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")))


def zone_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per file month and pickup zone name."""
    per_month = zone_revenue_by_pickup(yellow(spark, data_dir), zones(spark, data_dir), ["source_file"],
                                       {"source_month": file_month("source_file")})
    return per_month.select("source_month", "pickup_zone", "trips",
                            F.col("revenue").cast("double").alias("total_revenue"))


ZONE_REVENUE_BY_MONTH_SQL = """
SELECT regexp_extract(t.source_file, '(\\d{4}-\\d{2})', 1) AS source_month, z.Zone AS pickup_zone,
       COUNT(*) AS trips, CAST(SUM(CAST(t.total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue
FROM yellow_trips t JOIN zone_lookup z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""


def top_revenue_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone names with the largest revenue, ranked 1..k.

    Ties go to the name that sorts first, a null name last.
    """
    per_zone = zone_revenue_by_pickup(yellow(spark, data_dir), zones(spark, data_dir), [])
    order = [F.col("revenue").desc(), F.col("pickup_zone").asc_nulls_last()]
    best = top_k(per_zone, order, k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "pickup_zone", F.col("revenue").cast("double").alias("total_revenue"))


TOP_REVENUE_ZONES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, pickup_zone ASC NULLS LAST) AS INTEGER) AS rank,
       pickup_zone, CAST(rev AS DOUBLE) AS total_revenue
FROM (SELECT z.Zone AS pickup_zone, SUM(CAST(t.total_amount AS DECIMAL(20,2))) AS rev
      FROM yellow_trips t JOIN zone_lookup z ON t.PULocationID = z.LocationID GROUP BY 1)
ORDER BY rev DESC, pickup_zone ASC NULLS LAST LIMIT 10
"""


def zone_pair_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per (pickup zone name, drop-off zone name)."""
    zone_table = zones(spark, data_dir)
    per_pair = (yellow(spark, data_dir).groupBy("PULocationID", "DOLocationID")
                .agg(F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")))
    named = join_zone(join_zone(per_pair, zone_table, "PULocationID", "pickup"),
                      zone_table, "DOLocationID", "dropoff")
    return (named.groupBy("pickup_zone", "dropoff_zone")
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("double").alias("total_revenue")))


ZONE_PAIR_TRIP_COUNTS_SQL = """
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, COUNT(*) AS trips,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue
FROM yellow_trips t JOIN zone_lookup pz ON t.PULocationID = pz.LocationID
JOIN zone_lookup dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2
"""


def hourly_pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone id and hour of day (0-23), unknown ids included."""
    return (yellow(spark, data_dir)
            .groupBy("PULocationID", F.hour(PICKUP).alias("hour"))
            .agg(F.count("*").alias("trips")))


HOURLY_PICKUPS_BY_ZONE_SQL = """
SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips
FROM yellow_trips GROUP BY 1, 2
"""


def payment_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, exact tips and exact revenue per payment type, null as its own group."""
    return (yellow(spark, data_dir).groupBy("payment_type")
            .agg(F.count("*").alias("trips"),
                 money_sum("tip_amount").cast("double").alias("total_tip"),
                 money_sum("total_amount").cast("double").alias("total_revenue")))


PAYMENT_TYPE_TOTALS_SQL = """
SELECT payment_type, COUNT(*) AS trips,
       CAST(SUM(CAST(tip_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_tip,
       CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue
FROM yellow_trips GROUP BY 1
"""


def dropoff_vendor_counts(trips: DataFrame) -> DataFrame:
    """Trips per drop-off day and vendor of any yellow trip table.

    On the day-partitioned layout the day is the partition column, so the
    day is read from the directory names rather than computed per row.
    """
    day = F.col("dropoff_day") if "dropoff_day" in trips.columns else to_day(DROPOFF)
    return trips.groupBy(day.alias("dropoff_day"), "VendorID").agg(F.count("*").alias("trips"))


def daily_dropoff_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per drop-off day and vendor."""
    return dropoff_vendor_counts(yellow(spark, data_dir))


DAILY_DROPOFF_VENDOR_COUNTS_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_day, VendorID, COUNT(*) AS trips
FROM yellow_trips GROUP BY 1, 2
"""


def short_trip_share_by_zone(spark: SparkSession, data_dir: str, max_miles: float = 1.0) -> DataFrame:
    """All trips, trips of at most ``max_miles`` and their share, per pickup zone id."""
    short = F.count_if(F.col("trip_distance") <= F.lit(max_miles))
    return (yellow(spark, data_dir).groupBy("PULocationID")
            .agg(F.count("*").alias("trips"), short.alias("short_trips"))
            .withColumn("short_share", F.col("short_trips") / F.col("trips")))


SHORT_TRIP_SHARE_BY_ZONE_SQL = """
SELECT PULocationID, COUNT(*) AS trips, COUNT(*) FILTER (WHERE trip_distance <= 1) AS short_trips,
       (COUNT(*) FILTER (WHERE trip_distance <= 1)) / COUNT(*) AS short_share
FROM yellow_trips GROUP BY 1
"""


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare is exactly zero (negative zero included, nulls not)."""
    return yellow(spark, data_dir).where(F.col("fare_amount") == 0).agg(F.count("*").alias("trips"))


ZERO_FARE_COUNT_SQL = "SELECT COUNT(*) AS trips FROM yellow_trips WHERE fare_amount = 0"


def zone_revenue_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone name's share of its borough's exact revenue, per file month.

    Trips are aggregated per (file, zone id) before the zone join; the
    borough totals are a window over those aggregated rows, partitioned by
    (month, borough), so no window ever sees raw trips.
    """
    per_id = (yellow(spark, data_dir).groupBy("source_file", "PULocationID")
              .agg(money_sum("total_amount").alias("revenue"))
              .select(file_month("source_file").alias("source_month"), "PULocationID", "revenue"))
    named = join_zone(per_id, zones(spark, data_dir), "PULocationID", "pickup", attributes=("Zone", "Borough"))
    per_zone = (named.groupBy("source_month", F.col("pickup_borough").alias("borough"), "pickup_zone")
                .agg(F.sum("revenue").alias("revenue")))
    borough_total = F.sum("revenue").over(Window.partitionBy("source_month", "borough"))
    return per_zone.select("source_month", "borough", "pickup_zone",
                           F.col("revenue").cast("double").alias("total_revenue"),
                           F.when(borough_total != 0, F.col("revenue").cast("double") / borough_total.cast("double"))
                           .alias("revenue_share"))


ZONE_REVENUE_SHARE_BY_BOROUGH_SQL = """
WITH z AS (
  SELECT regexp_extract(t.source_file, '(\\d{4}-\\d{2})', 1) AS source_month, l.Borough AS borough,
         l.Zone AS pickup_zone, SUM(CAST(t.total_amount AS DECIMAL(20,2))) AS revenue
  FROM yellow_trips t JOIN zone_lookup l ON t.PULocationID = l.LocationID GROUP BY 1, 2, 3)
SELECT source_month, borough, pickup_zone, CAST(revenue AS DOUBLE) AS total_revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY source_month, borough) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY source_month, borough) AS DOUBLE)
       END AS revenue_share
FROM z
"""
