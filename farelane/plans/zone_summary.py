"""A stored summary of revenue per pickup zone and month, refreshed only for months that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import money_sum
from farelane.plans.csv_loads import MONTH_COLUMN
from farelane.sinks.conf import session_conf

PARTITIONS = ["taxi_type", MONTH_COLUMN]


def zone_revenue(trips: DataFrame, zones: DataFrame, taxi_type: str) -> DataFrame:
    """Trips and exact revenue per month and pickup zone name.

    Trips are summed by zone id first, so the join sees one row per id and
    month. Ids that share a name merge, a null name is a group of its own, and
    trips of unknown ids drop out.
    """
    by_id = trips.groupBy(MONTH_COLUMN, "PULocationID").agg(F.count("*").alias("trips"), money_sum("total_amount").alias("revenue"))
    named = by_id.join(zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pickup_zone")), "PULocationID")
    return (named.groupBy(MONTH_COLUMN, "pickup_zone").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
            .select("pickup_zone", "trips", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
                    F.lit(taxi_type).alias("taxi_type"), MONTH_COLUMN))


def refresh_zone_summary(spark: SparkSession, summary: str, trips: str, zones: DataFrame, taxi_type: str,
                         months: list[str] | None = None) -> DataFrame:
    """Bring ``summary`` up to date with the month-partitioned table ``trips``; return it.

    Only ``months`` are read and rewritten, or all months that either table
    holds. A month without trips has no rows.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {summary} (pickup_zone string, trips bigint, total_revenue double, taxi_type string, "
              f"{MONTH_COLUMN} string) USING parquet PARTITIONED BY (taxi_type, {MONTH_COLUMN})")
    current = spark.table(trips) if months is None else spark.table(trips).where(F.col(MONTH_COLUMN).isin(months))
    stored = [dict(part.split("=", 1) for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {summary}").collect()]
    stale = {p[MONTH_COLUMN] for p in stored if p["taxi_type"] == taxi_type and (months is None or p[MONTH_COLUMN] in months)}
    fresh = zone_revenue(current, zones, taxi_type)
    filled = Observation()
    observed = fresh.observe(filled, F.collect_set(MONTH_COLUMN).alias("months"))
    # One small file per month: the summary has at most one row per zone name and month.
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        observed.repartition(*PARTITIONS).write.insertInto(summary, overwrite=True)
    for month in sorted(stale - set(filled.get["months"])):
        spark.sql(f"ALTER TABLE {summary} DROP IF EXISTS PARTITION (taxi_type = '{taxi_type}', {MONTH_COLUMN} = '{month}')")
    return spark.table(summary)
