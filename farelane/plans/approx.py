"""Approximate summaries per monthly file: distinct zone pairs, distance quantiles, heavy zones.

All three are single aggregate passes with mergeable per-task states
(HyperLogLog++ registers, Greenwald-Khanna summaries, per-id counters), so
their shuffle size is independent of the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.plans.common import yellow

# Relative standard deviation of the HyperLogLog++ estimate; 1% keeps a 5%
# error bound five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (pickup id, drop-off id) pairs per monthly file; pairs with a null id ignored."""
    trips = yellow(spark, data_dir).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    pair = F.struct("PULocationID", "DOLocationID")
    return trips.groupBy("source_file").agg(F.approx_count_distinct(pair, rsd).alias("distinct_pairs"))


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile distance per monthly file (values from the data)."""
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (yellow(spark, data_dir).where(F.col("trip_distance").isNotNull())
            .groupBy("source_file").agg(q.alias("q"))
            .select("source_file", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_pickup_zones(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Pickup zone ids holding at least ``share`` of all trips, with their trip counts.

    Zone ids are a small domain, so one partial counter per id per task is
    the whole aggregation state; the counts are exact, which meets any
    error allowance, and the total comes from the same pass.
    """
    trips = yellow(spark, data_dir)
    per_id = trips.groupBy("PULocationID").agg(F.count("*").alias("trips"))
    # The total is a scalar subquery over a column-less scan (row counts only).
    total = trips.agg(F.count("*")).scalar()
    return per_id.where(F.col("trips") >= F.lit(share) * total)
