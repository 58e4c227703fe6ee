"""Forecasting how many pickups each zone will have in every hour of a coming period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.columns import ts
from farelane.plans.common import yellow

#: Weeks of evidence that an hour of the week must outweigh to move away from the zone's mean at that hour of any day.
PRIOR_WEEKS = 30


def forecast_zone_demand(trips: DataFrame, learn_from: dt.date, learn_until: dt.date, start: dt.date, end: dt.date,
                         prior_weeks: int = PRIOR_WEEKS) -> DataFrame:
    """Expected pickups per zone and hour from ``start`` up to ``end``: PULocationID, hour and forecast.

    Every zone with a pickup from ``learn_from`` up to ``learn_until`` gets a row
    for every hour, and nothing outside that time is looked at. A zone's demand
    at an hour of the week is its mean there, pulled towards its mean at that
    hour over all days: most zones have few pickups, so a single weekday says little.
    """
    days = [learn_from + dt.timedelta(n) for n in range((learn_until - learn_from).days)]
    # Spark's day of the week counts from Sunday.
    weeks = F.element_at(F.array(*(F.lit(sum(d.isoweekday() % 7 == w for d in days)) for w in range(7))), F.col("weekday"))
    pickup = F.col("tpep_pickup_datetime")
    learned = trips.where((pickup >= ts(f"{learn_from} 00:00:00")) & (pickup < ts(f"{learn_until} 00:00:00")))
    # Partial counts leave at most 168 rows per zone, so a busy zone is no hot key.
    counts = learned.groupBy("PULocationID", F.dayofweek(pickup).alias("weekday"), F.hour(pickup).alias("at")).agg(F.count("*").alias("trips"))
    slots = F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("at")
    grid = counts.select("PULocationID").distinct().select("PULocationID", slots[0]).select("*", slots[1])
    filled = grid.join(counts, ["PULocationID", "weekday", "at"], "left").na.fill(0, ["trips"])
    daily = F.sum("trips").over(Window.partitionBy("PULocationID", "at")) / len(days)
    expected = filled.select("PULocationID", "weekday", "at", ((F.col("trips") + daily * prior_weeks) / (weeks + prior_weeks)).alias("forecast"))
    hours = F.sequence(ts(f"{start} 00:00:00"), ts(f"{end - dt.timedelta(1)} 23:00:00"), F.expr("INTERVAL 1 HOUR"))
    calendar = trips.sparkSession.range(1).select(F.explode(hours).alias("hour"))
    calendar = calendar.select("hour", F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("at"))
    return expected.join(calendar, ["weekday", "at"]).select("PULocationID", "hour", "forecast")


def forecast_june_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected yellow pickups per zone and hour of June 2024, learned from January to May."""
    return forecast_zone_demand(yellow(spark, data_dir), dt.date(2024, 1, 1), dt.date(2024, 6, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1))
