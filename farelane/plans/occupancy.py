"""How many taxis were busy at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.sources.tables import trips_with_type


def peak_under_way(trips: DataFrame) -> DataFrame:
    """Per taxi type and day: the largest number of trips under way at once, and the first instant with that many.

    ``trips`` has taxi_type, pickup_datetime and dropoff_datetime. A trip is under
    way from its pickup up to, not including, its drop-off, and belongs to every
    day it touches; one that does not last counts nowhere. Starts and ends are
    summed per instant before anything is ordered, so a day is never longer than
    its number of instants, however many trips it has.
    """
    lasting = trips.where("dropoff_datetime > pickup_datetime")
    last_day = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    daily = lasting.select("*", F.explode(F.sequence(F.to_date("pickup_datetime"), last_day)).alias("day"))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    begins = F.struct(F.greatest("pickup_datetime", midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.least("dropoff_datetime", next_midnight).alias("at"), F.lit(-1).alias("change"))
    changes = (daily.select("taxi_type", "day", F.inline(F.array(begins, ends))).groupBy("taxi_type", "day", "at")
               .agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("taxi_type", "day").orderBy("at")
    running = changes.withColumn("under_way", F.sum("change").over(so_far))
    peak = F.min(F.struct((-F.col("under_way")).alias("fewest"), "at")).alias("peak")
    return running.groupBy("taxi_type", "day").agg(peak).select(
        "taxi_type", "day", (-F.col("peak.fewest")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of every day, for yellow and for green taxis."""
    return peak_under_way(trips_with_type(spark, data_dir, ["pickup_datetime", "dropoff_datetime"]))


# Counts, at the start of each trip and at midnight, the trips that have begun and not ended.
PEAK_TRIPS_UNDER_WAY_SQL = """
WITH t AS (SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM yellow_trips
           UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips),
d AS (SELECT taxi_type, b, e, CAST(unnest(generate_series(date_trunc('day', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS day
      FROM t WHERE e > b),
p AS (SELECT taxi_type, day, greatest(b, CAST(day AS TIMESTAMP)) AS b, e FROM d),
c AS (SELECT x.taxi_type, x.day, x.b AS moment,
             (SELECT COUNT(*) FROM p WHERE p.taxi_type = x.taxi_type AND p.day = x.day AND p.b <= x.b AND p.e > x.b) AS n
      FROM (SELECT DISTINCT taxi_type, day, b FROM p) x)
SELECT taxi_type, day, MAX(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at FROM c GROUP BY taxi_type, day
"""
