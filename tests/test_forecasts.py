"""Demand forecasts, expected fares and busy taxis over the given tables and made-up trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from farelane.plans import demand, fares, occupancy
from farelane.sources.tables import read_table
from tests.conftest import assert_same, data_dir, duck


def test_forecast_beats_nothing_less_than_the_baseline(spark):
    trips = read_table(spark, data_dir("sf0.01"), "yellow_trips")
    forecast = demand.forecast_june_demand(spark, data_dir("sf0.01")).toPandas()
    hours = trips.groupBy("PULocationID", F.date_trunc("hour", F.col("tpep_pickup_datetime").cast("timestamp")).cast("timestamp_ntz").alias("hour")).count().toPandas()
    learned = hours[(hours.hour >= "2024-01-01") & (hours.hour < "2024-06-01")]
    zones = set(learned.PULocationID)
    assert len(forecast) == 720 * len(zones) and set(forecast.PULocationID) == zones and not forecast.duplicated(["PULocationID", "hour"]).any()
    assert forecast.forecast.notna().all() and (forecast.forecast >= 0).all()
    mean = learned.groupby(["PULocationID", learned.hour.dt.hour.rename("at")])["count"].sum() / 152
    both = forecast.merge(hours, "left", ["PULocationID", "hour"]).fillna({"count": 0})
    baseline = mean.reindex(list(zip(both.PULocationID, both.hour.dt.hour))).fillna(0).to_numpy()
    assert ((both.forecast - both["count"]) ** 2).mean() <= 1.1 * ((baseline - both["count"]) ** 2).mean()


def test_forecast_looks_at_the_learning_time_only(spark):
    at = lambda *when: dt.datetime(2024, *when)
    learned = [(1, at(1, 1, 5)), (1, at(1, 1, 5, 59)), (1, at(1, 9, 23)), (7, at(1, 14, 0))]
    later = [(1, at(1, 15, 5)), (9, at(1, 15, 0)), (1, dt.datetime(2023, 12, 31, 23, 59))]
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 15), dt.date(2024, 1, 15), dt.date(2024, 1, 16)]
    run = lambda rows: sorted(map(tuple, demand.forecast_zone_demand(
        spark.createDataFrame(rows, "PULocationID long, tpep_pickup_datetime timestamp_ntz"), *days, prior_weeks=1).collect()))
    found = run(learned)
    assert found == run(learned + later) and len(found) == 48
    # Two Mondays with two pickups at five, and a mean of 2/14 over all days.
    assert abs(dict((r[:2], r[2]) for r in found)[1, at(1, 15, 5)] - (2 + 2 / 14) / 3) < 1e-12


def test_expected_fares(spark):
    june = fares.estimate_june_fares(spark, data_dir("sf0.01"))
    assert june.where("expected_fare IS NULL OR isnan(expected_fare) OR expected_fare < 0").count() == 0
    trips = read_table(spark, data_dir("sf0.01"), "yellow_trips")
    assert june.count() == trips.where("source_file LIKE '%2024-06%'").count()
    usual = trips.where("source_file NOT LIKE '%2024-06%'").agg(F.median("fare_amount")).first()[0]
    gap = lambda guess: F.avg(F.abs(guess - F.col("fare_amount")))
    own, plain = june.where("fare_amount > 0 AND trip_distance < 100").agg(gap(F.col("expected_fare")), gap(F.lit(usual))).first()
    assert own <= plain / 10


def test_busy_taxis(spark):
    at = lambda *when: dt.datetime(2024, 5, *when)
    trips = [(at(1, 10), at(1, 11)), (at(1, 11), at(1, 12)), (at(1, 10, 30), at(1, 10, 30)), (at(1, 23), at(3, 0)), (at(1, 23), at(3, 0)), (at(2, 9), at(2, 8))]
    rows = spark.createDataFrame([("yellow", *t) for t in trips], "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert sorted(tuple(r)[1:] for r in occupancy.peak_under_way(rows).collect()) == [(dt.date(2024, 5, 1), 2, at(1, 23)), (dt.date(2024, 5, 2), 2, at(2, 0))]
    folder = os.path.join(data_dir("sf0.001"))
    assert_same(occupancy.peak_trips_under_way(spark, folder), duck(folder), occupancy.PEAK_TRIPS_UNDER_WAY_SQL)
