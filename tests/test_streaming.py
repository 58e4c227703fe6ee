"""Streaming jobs survive a stop and restart without losing or repeating rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from farelane.plans.common import yellow, zones
from farelane.plans import quality
from farelane.sinks.conf import session_conf
from farelane.streaming import trip_streams as S
from tests.conftest import data_dir


def split_into_files(spark, df, folder, names_and_filters):
    """Write each (file name, filter) slice of ``df`` as a single Parquet file in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for name, cond in names_and_filters:
        tmp = folder + "-tmp-" + name
        df.where(cond).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(folder, name)
        shutil.move(os.path.join(tmp, part), target)
        paths.append(target)
    return paths


def arrive(paths, watched):
    os.makedirs(watched, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(watched, os.path.basename(p)))


def run_until_idle(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_file_ingest_loads_each_file_once_across_restart(spark, scratch):
    trips = yellow(spark, data_dir("odd"))
    names = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    files = split_into_files(spark, trips.drop("source_file"), os.path.join(scratch, "staged"),
                             [(n, F.col("source_file") == n) for n in names])
    schema = spark.read.parquet(files[0]).schema
    watched, target, checkpoint = (os.path.join(scratch, d) for d in ("watched", "table", "checkpoint"))
    arrive(files[:3], watched)
    run_until_idle(S.start_file_ingest(spark, watched, schema, target, checkpoint))
    # Restarting with nothing new must not load anything twice.
    run_until_idle(S.start_file_ingest(spark, watched, schema, target, checkpoint))
    arrive(files[3:], watched)
    run_until_idle(S.start_file_ingest(spark, watched, schema, target, checkpoint))
    loaded = spark.read.parquet(target)
    assert loaded.count() == trips.count()
    expected = trips.groupBy(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("m")).count()
    got = loaded.groupBy(F.col("source_month").alias("m")).count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_running_totals_and_router_match_batch(spark, scratch):
    path = data_dir("odd")
    trips, zone_table = yellow(spark, path), zones(spark, path)
    files = split_into_files(spark, trips, os.path.join(scratch, "chunks"),
                             [(f"part{i}.parquet", F.pmod(F.xxhash64(*trips.columns), F.lit(4)) == i)
                              for i in range(4)])
    watched = os.path.join(scratch, "watched")
    counts, revenue = os.path.join(scratch, "counts"), os.path.join(scratch, "revenue")
    valid, quarantine = os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine")
    for batch in (files[:2], files[2:]):
        arrive(batch, watched)
        stream = S.read_trip_stream(spark, watched, trips.schema, files_per_batch=1).drop("_file_name")
        run_until_idle(S.start_running_totals(S.month_counts(stream), counts, os.path.join(scratch, "c1")))
        stream = S.read_trip_stream(spark, watched, trips.schema, files_per_batch=1).drop("_file_name")
        run_until_idle(S.start_running_totals(S.zone_revenue(stream, zone_table), revenue,
                                              os.path.join(scratch, "c2")))
        stream = S.read_trip_stream(spark, watched, trips.schema, files_per_batch=1).drop("_file_name")
        run_until_idle(S.start_quarantine_router(stream, zone_table, valid, quarantine, os.path.join(scratch, "c3")))

    want = {r[0]: r[1] for r in trips.groupBy("source_file").count().collect()}
    assert {r[0]: r[1] for r in S.read_running_totals(spark, counts).collect()} == want

    per_zone = S.read_running_totals(spark, revenue)
    assert per_zone.agg(F.sum("trips")).first()[0] == trips.join(
        zone_table, trips["PULocationID"] == zone_table["LocationID"]).count()

    batch_q = quality.quarantine_reason(trips, zone_table)
    want_q = sorted(map(str, batch_q.where(F.col("reason").isNotNull()).collect()))
    assert sorted(map(str, S.read_routed(spark, quarantine).collect())) == want_q
    assert S.read_routed(spark, valid).count() + len(want_q) == trips.count()


def test_hourly_windows_drop_late_rows(spark, scratch):
    # Made-up pickups arriving in this order, one file each.
    rows = [(1, "2024-01-01 10:05:00"), (1, "2024-01-01 10:20:00"), (2, "2024-01-01 13:00:00"),
            (1, "2024-01-01 10:30:00"), (3, "2024-01-01 16:00:00")]
    df = spark.createDataFrame(rows, "PULocationID long, t string").select(
        "PULocationID", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
    files = split_into_files(spark, df, os.path.join(scratch, "in"),
                             [(f"f{i}.parquet", F.col("tpep_pickup_datetime") == F.lit(t).cast("timestamp_ntz"))
                              for i, (_, t) in enumerate(rows)])
    watched, target = os.path.join(scratch, "watched"), os.path.join(scratch, "out")
    os.makedirs(watched)
    query = S.start_hourly_windows(S.read_trip_stream(spark, watched, df.schema, files_per_batch=1)
                                   .drop("_file_name"), target, os.path.join(scratch, "ck"))
    try:
        for f in files:
            arrive([f], watched)
            query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((str(r["window_start"]), r["PULocationID"], r["trips"]) for r in spark.read.parquet(target).collect())
    # The 10:30 row arrives after the 13:00 row moved the watermark past 11:00, so it is dropped;
    # the last window is still open when the stream ends.
    assert got == [("2024-01-01 10:00:00", 1, 2), ("2024-01-01 13:00:00", 2, 1)]


def test_hourly_windows_in_any_time_zone_and_with_a_stray_date(spark):
    # Made-up pickups: one in the hour that New York skips in March, and one with a wrong year.
    rows = [("2024-03-10 02:30:00", "yellow_tripdata_2024-03.parquet"), ("2031-01-01 00:00:00", "yellow_tripdata_2024-03.parquet"),
            ("2024-02-29 23:59:59.5", "yellow_tripdata_2024-03.parquet"), ("1969-12-31 23:30:00", "yellow_tripdata_2024-03.parquet")]
    trips = spark.createDataFrame([(1, *r) for r in rows], "PULocationID long, t string, source_file string")
    trips = trips.select("PULocationID", "source_file", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        found = S.hourly_windows(trips).select(F.col("window_start").cast("string"), F.col("window_end").cast("string"), "trips").collect()
    assert sorted(map(tuple, found)) == [("1969-12-31 23:00:00", "1970-01-01 00:00:00", 1), ("2024-02-29 23:00:00", "2024-03-01 00:00:00", 1),
                                         ("2024-03-10 02:00:00", "2024-03-10 03:00:00", 1)]
