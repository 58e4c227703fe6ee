"""Questions over green trips: short trips, longest trip days, revenue and tip leaders.

Time ranges are half-open ``[start, end)`` on ``lpep_pickup_datetime`` with
zone-less literals, so the bounds reach the Parquet scan as pushed filters
and null timestamps never match. Zone names group exactly as stored: ids
sharing a name merge and a null name is one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import money_sum, to_day, ts
from farelane.operators.joins import join_zone
from farelane.operators.topk import first_per_group, top_k
from farelane.plans.common import green, zones

PICKUP = "lpep_pickup_datetime"
NOVEMBER_2025 = ("2025-11-01 00:00:00", "2025-12-01 00:00:00")


def picked_up_between(start: str, end: str, col: str = PICKUP) -> Column:
    """``start <= col < end`` with timestamp literals."""
    return (F.col(col) >= ts(start)) & (F.col(col) < ts(end))


def short_trip_count(spark: SparkSession, data_dir: str, period: tuple[str, str] = NOVEMBER_2025,
                     max_miles: float = 1.0) -> DataFrame:
    """Trips of the period with a distance of at most ``max_miles``."""
    return (green(spark, data_dir)
            .where(picked_up_between(*period) & (F.col("trip_distance") <= F.lit(max_miles)))
            .agg(F.count("*").alias("trips")))


SHORT_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00' AND trip_distance <= 1
"""


def longest_trip_day(spark: SparkSession, data_dir: str, period: tuple[str, str] = NOVEMBER_2025,
                     below_miles: float = 100.0) -> DataFrame:
    """The pickup day of the period whose longest trip under ``below_miles`` is longest.

    Ties go to the earliest day; no row when nothing qualifies.
    """
    per_day = (green(spark, data_dir)
               .where(picked_up_between(*period) & (F.col("trip_distance") < F.lit(below_miles)))
               .groupBy(to_day(PICKUP).alias("pickup_day"))
               .agg(F.max("trip_distance").alias("max_trip_distance")))
    return top_k(per_day, [F.col("max_trip_distance").desc(), F.col("pickup_day").asc()], 1)


LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, MAX(trip_distance) AS max_trip_distance
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00' AND trip_distance < 100
GROUP BY 1 ORDER BY max_trip_distance DESC, pickup_day ASC LIMIT 1
"""


def top_revenue_zone(spark: SparkSession, data_dir: str,
                     period: tuple[str, str] = ("2025-11-18 00:00:00", "2025-11-19 00:00:00")) -> DataFrame:
    """The pickup zone name with the largest revenue in the period; ties to the first name."""
    per_id = (green(spark, data_dir).where(picked_up_between(*period))
              .groupBy("PULocationID").agg(money_sum("total_amount").alias("revenue")))
    per_zone = (join_zone(per_id, zones(spark, data_dir), "PULocationID", "pickup")
                .groupBy("pickup_zone").agg(F.sum("revenue").alias("revenue")))
    best = top_k(per_zone, [F.col("revenue").desc(), F.col("pickup_zone").asc_nulls_last()], 1)
    return best.select("pickup_zone", F.col("revenue").cast("double").alias("total_revenue"))


TOP_REVENUE_ZONE_SQL = """
SELECT z.Zone AS pickup_zone, CAST(SUM(CAST(t.total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue
FROM green_trips t JOIN zone_lookup z ON t.PULocationID = z.LocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2025-11-18 00:00:00'
  AND t.lpep_pickup_datetime < TIMESTAMP '2025-11-19 00:00:00'
GROUP BY 1 ORDER BY SUM(CAST(t.total_amount AS DECIMAL(20,2))) DESC, pickup_zone ASC NULLS LAST LIMIT 1
"""


def _tip_maxima_by_pair(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Largest tip and trip count per (pickup zone name, drop-off zone name)."""
    per_pair = (trips.groupBy("PULocationID", "DOLocationID")
                .agg(F.max("tip_amount").alias("max_tip"), F.count("*").alias("trips")))
    named = join_zone(join_zone(per_pair, zone_table, "PULocationID", "pickup"),
                      zone_table, "DOLocationID", "dropoff")
    return (named.groupBy("pickup_zone", "dropoff_zone")
            .agg(F.max("max_tip").alias("max_tip"), F.sum("trips").alias("trips")))


def max_tip_by_zone_pair(spark: SparkSession, data_dir: str,
                         period: tuple[str, str] = NOVEMBER_2025) -> DataFrame:
    """Largest single tip and trips per (pickup, drop-off) zone name pair of the period."""
    trips = green(spark, data_dir).where(picked_up_between(*period))
    return _tip_maxima_by_pair(trips, zones(spark, data_dir))


MAX_TIP_BY_ZONE_PAIR_SQL = """
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, MAX(t.tip_amount) AS max_tip, COUNT(*) AS trips
FROM green_trips t JOIN zone_lookup pz ON t.PULocationID = pz.LocationID
JOIN zone_lookup dz ON t.DOLocationID = dz.LocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND t.lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
GROUP BY 1, 2
"""

def best_tip_order() -> list[Column]:
    """Largest tip first with a null maximum ahead of all, then drop-off name, null last."""
    return [F.col("max_tip").desc_nulls_first(), F.col("dropoff_zone").asc_nulls_last()]


def top_tip_dropoff_per_pickup_zone(spark: SparkSession, data_dir: str,
                                    period: tuple[str, str] = NOVEMBER_2025) -> DataFrame:
    """For each pickup zone name, the drop-off zone name with the largest single tip.

    A null maximum ranks first; ties go to the name that sorts first, null last.
    """
    pairs = max_tip_by_zone_pair(spark, data_dir, period)
    return first_per_group(pairs, ["pickup_zone"], best_tip_order()).select(
        "pickup_zone", "dropoff_zone", "max_tip")


TOP_TIP_DROPOFF_PER_PICKUP_ZONE_SQL = """
SELECT pickup_zone, dropoff_zone, max_tip FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY pickup_zone
                               ORDER BY max_tip DESC NULLS FIRST, dropoff_zone ASC NULLS LAST) AS rn
  FROM (""" + MAX_TIP_BY_ZONE_PAIR_SQL + """)) WHERE rn = 1
"""


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str, pickup_zone_id: int = 74,
                         period: tuple[str, str] = NOVEMBER_2025) -> DataFrame:
    """For pickups in the zone named like ``pickup_zone_id``, the drop-off zone with the largest tip.

    Every id sharing that zone name counts as the pickup zone. A null
    maximum ranks first; ties go to the name that sorts first, null last.
    """
    zone_table = zones(spark, data_dir)
    name = zone_table.where(F.col("LocationID") == F.lit(pickup_zone_id)).select(F.col("Zone").alias("name"))
    pickup_ids = (zone_table.join(name, zone_table["Zone"] == name["name"], "left_semi")
                  .where(F.col("LocationID").isNotNull())
                  .select(F.col("LocationID").alias("PULocationID")))
    trips = (green(spark, data_dir).where(picked_up_between(*period))
             .join(pickup_ids, "PULocationID", "left_semi"))
    per_id = trips.groupBy("DOLocationID").agg(F.max("tip_amount").alias("max_tip"))
    per_zone = (join_zone(per_id, zone_table, "DOLocationID", "dropoff")
                .groupBy("dropoff_zone").agg(F.max("max_tip").alias("max_tip")))
    return top_k(per_zone, best_tip_order(), 1)


TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT dz.Zone AS dropoff_zone, MAX(t.tip_amount) AS max_tip
FROM green_trips t JOIN zone_lookup pz ON t.PULocationID = pz.LocationID
JOIN zone_lookup dz ON t.DOLocationID = dz.LocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND t.lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
  AND pz.Zone = (SELECT Zone FROM zone_lookup WHERE LocationID = 74)
GROUP BY 1 ORDER BY max_tip DESC NULLS FIRST, dropoff_zone ASC NULLS LAST LIMIT 1
"""


def daily_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and exact revenue per pickup day and pickup zone name over all green trips."""
    per_id = (green(spark, data_dir).where(F.col(PICKUP).isNotNull())
              .groupBy(to_day(PICKUP).alias("pickup_day"), "PULocationID")
              .agg(F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")))
    named = join_zone(per_id, zones(spark, data_dir), "PULocationID", "pickup")
    return (named.groupBy("pickup_day", "pickup_zone")
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("double").alias("total_revenue")))


DAILY_ZONE_REVENUE_SQL = """
SELECT CAST(t.lpep_pickup_datetime AS DATE) AS pickup_day, z.Zone AS pickup_zone, COUNT(*) AS trips,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue
FROM green_trips t JOIN zone_lookup z ON t.PULocationID = z.LocationID
WHERE t.lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def longest_trip_day_per_month(spark: SparkSession, data_dir: str, below_miles: float = 100.0) -> DataFrame:
    """Per pickup month, the day whose longest trip under ``below_miles`` is longest (earliest on ties)."""
    per_day = (green(spark, data_dir)
               .where(F.col(PICKUP).isNotNull() & (F.col("trip_distance") < F.lit(below_miles)))
               .groupBy(to_day(PICKUP).alias("pickup_day"))
               .agg(F.max("trip_distance").alias("max_trip_distance"))
               .withColumn("pickup_month", F.date_format("pickup_day", "yyyy-MM")))
    best = first_per_group(per_day, ["pickup_month"],
                           [F.col("max_trip_distance").desc(), F.col("pickup_day").asc()])
    return best.select("pickup_month", "pickup_day", "max_trip_distance")


LONGEST_TRIP_DAY_PER_MONTH_SQL = """
SELECT pickup_month, pickup_day, max_trip_distance FROM (
  SELECT strftime(pickup_day, '%Y-%m') AS pickup_month, pickup_day, max_trip_distance,
         ROW_NUMBER() OVER (PARTITION BY strftime(pickup_day, '%Y-%m')
                            ORDER BY max_trip_distance DESC, pickup_day ASC) AS rn
  FROM (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, MAX(trip_distance) AS max_trip_distance
        FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL AND trip_distance < 100 GROUP BY 1))
WHERE rn = 1
"""


def short_trip_counts_by_month(spark: SparkSession, data_dir: str, max_miles: float = 1.0) -> DataFrame:
    """All trips and trips of at most ``max_miles`` per pickup month."""
    return (green(spark, data_dir).where(F.col(PICKUP).isNotNull())
            .groupBy(F.date_format(PICKUP, "yyyy-MM").alias("pickup_month"))
            .agg(F.count("*").alias("trips"),
                 F.count_if(F.col("trip_distance") <= F.lit(max_miles)).alias("short_trips")))


SHORT_TRIP_COUNTS_BY_MONTH_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE trip_distance <= 1) AS short_trips
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1
"""
