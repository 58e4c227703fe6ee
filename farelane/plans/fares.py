"""What a trip should have cost by the meter, so that wrong fares stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import file_month, wall_seconds
from farelane.plans.common import yellow

#: Trips beyond these limits have a broken clock or odometer and teach nothing.
LONGEST_MINUTES, LONGEST_MILES = 240, 100
#: How often the meter is fitted again without the fares that lie far from it.
ROUNDS = 3
FAR = 3.0


def trip_minutes() -> Column:
    return wall_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60


def _measured(trips: DataFrame) -> DataFrame:
    minutes = trip_minutes()
    usable = minutes.between(0, LONGEST_MINUTES) & (minutes > 0)
    return trips.select("*", F.coalesce("RatecodeID", F.lit(-1)).alias("_rate"), F.when(usable, minutes).alias("_minutes"))


def expected(meter: str = "_meter") -> Column:
    """The fare by ``meter``; a trip without a usable duration takes as long as others of its distance."""
    value = lambda name: F.col(f"{meter}.{name}")
    miles = F.col("trip_distance")
    minutes = F.coalesce("_minutes", F.greatest(value("minutes_start") + value("minutes_per_mile") * miles, F.lit(0.0)))
    return value("start") + value("per_mile") * miles + value("per_minute") * minutes


def _fit(rows: DataFrame) -> DataFrame:
    """Least squares of fares on miles and minutes, per rate code and (``_rate`` null) over all."""
    fare, miles, minutes = "fare_amount", "trip_distance", "_minutes"
    sums = rows.rollup("_rate").agg(
        *(F.avg(c).alias(f"m_{c}") for c in (fare, miles, minutes)), F.var_pop(miles).alias("v1"), F.var_pop(minutes).alias("v2"),
        F.covar_pop(miles, minutes).alias("c12"), F.covar_pop(fare, miles).alias("c1"), F.covar_pop(fare, minutes).alias("c2"))
    spread = F.nullif(F.expr("v1 * v2 - c12 * c12"), F.lit(0.0))
    fitted = sums.withColumn("per_mile", F.expr("c1 * v2 - c2 * c12") / spread).withColumn("per_minute", F.expr("c2 * v1 - c1 * c12") / spread)
    fitted = fitted.withColumn("minutes_per_mile", F.try_divide("c12", "v1"))
    return fitted.where("per_mile IS NOT NULL AND minutes_per_mile IS NOT NULL").select(
        "_rate", F.struct("per_mile", "per_minute", "minutes_per_mile", F.expr(f"m_{fare} - per_mile * m_{miles} - per_minute * m_{minutes}").alias("start"),
                          F.expr(f"m_{minutes} - minutes_per_mile * m_{miles}").alias("minutes_start")).alias("_meter"))


def _with_meter(rows: DataFrame, meters: DataFrame) -> DataFrame:
    """Add each trip's meter; rate codes that were never fitted use the one of all trips."""
    overall = meters.where("_rate IS NULL").first()
    general = F.struct(*(F.lit(v).alias(n) for n, v in overall["_meter"].asDict().items())) if overall else F.lit(None)
    return (rows.join(meters.where("_rate IS NOT NULL").withColumnRenamed("_meter", "_own"), "_rate", "left")
            .withColumn("_meter", F.coalesce("_own", general)).drop("_own"))


def fit_meters(trips: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Price at the start, per mile and per minute for every rate code, learned from past trips.

    Each round is a few sums per rate code over all trips. Later rounds leave
    out fares further from the meter than ``FAR`` times the mean distance, such
    as agreed prices and typing errors.
    """
    rows = _measured(trips).where((F.col("fare_amount") > 0) & F.col("trip_distance").between(0, LONGEST_MILES) & F.col("_minutes").isNotNull())
    settled = lambda fitted: trips.sparkSession.createDataFrame(fitted.collect(), fitted.schema)
    meters = settled(_fit(rows))
    for _ in range(rounds):
        judged = _with_meter(rows, meters).withColumn("_gap", F.abs(F.col("fare_amount") - expected()))
        limit = judged.agg(F.avg("_gap")).first()[0] or 0.0
        meters = settled(_fit(judged.where(F.col("_gap") <= FAR * limit).drop("_meter")))
    return meters


def estimate_fares(trips: DataFrame, meters: DataFrame) -> DataFrame:
    """``trips`` with ``expected_fare``, which depends on rate code, distance and times only and is never negative."""
    fare = F.greatest(F.coalesce(F.nanvl(expected(), F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    return _with_meter(_measured(trips), meters).select(*trips.columns, fare.alias("expected_fare"))


def estimate_june_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of the June 2024 file with the fare to expect by the meters of January to May."""
    trips, month = yellow(spark, data_dir), file_month("source_file")
    meters = fit_meters(trips.where(month.between("2024-01", "2024-05")))
    june = trips.where(month == "2024-06").select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "RatecodeID",
                                                  "PULocationID", "DOLocationID", "fare_amount")
    return estimate_fares(june, meters)
