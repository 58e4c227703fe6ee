"""Publishing the trip tables; all trips are made up."""

import datetime as dt
import os
import uuid

import pytest

from farelane.plans import layouts, warehouse

SCHEMA = "VendorID long, tpep_dropoff_datetime timestamp_ntz, total_amount double"


@pytest.fixture()
def job(spark, scratch):
    database = f"published_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/warehouse'")
    tables = tuple(f"{database}.{layout}" for layout in ("external", "native", "by_day"))

    def run(months):
        """Land one file per month, each with as many trips as its number, and publish them."""
        folder, rows = f"{scratch}/{uuid.uuid4().hex[:8]}", []
        for month in months:
            trips = [(2, dt.datetime(2024, month, day + 1, 23, 59), 1.0) for day in range(month)]
            spark.createDataFrame(trips, SCHEMA).coalesce(1).write.parquet(f"{folder}/{month}")
            part = next(n for n in os.listdir(f"{folder}/{month}") if n.endswith(".parquet"))
            rows.append((f"{month}.parquet", f"{folder}/{month}/{part}", f"raw/yellow/{2023 + month % 2}/{month}.parquet"))
        rows.append(("absent.parquet", f"{folder}/absent.parquet", "raw/yellow/2024/absent.parquet"))
        manifest = spark.createDataFrame(rows, "file_name string, source_url string, object_path string")
        return warehouse.publish_trip_warehouse(spark, manifest, f"{scratch}/raw", f"{folder}/status", tables, before_retry=lambda attempt: None)

    return run, tables


def test_tables_hold_the_landed_files_only(spark, job):
    run, tables = job
    assert sorted((r.file_name, r.attempts, r.status, r.rows) for r in run([1, 2]).collect()) == [
        ("1.parquet", 1, "landed", 1), ("2.parquet", 1, "landed", 2), ("absent.parquet", 3, "missing", 0)]
    assert [spark.table(t).count() for t in tables] == [3, 3, 3]
    run([3])
    assert [spark.table(t).count() for t in tables] == [3, 3, 3]
    assert {r[0].month for r in spark.table(tables[1]).select("tpep_dropoff_datetime").collect()} == {3}
    # Published names keep the day bounds that prune partitions, and former tables are gone.
    days = layouts.read_time_range(spark, tables[2], "tpep_dropoff_datetime", "2024-03-01 00:00:00", "2024-03-02 00:00:00")
    assert "PartitionFilters: [isnotnull(dropoff_day" in days._jdf.queryExecution().toString() and days.count() == 1
    assert spark.sql(f"SHOW TABLES IN {tables[0].split('.')[0]}").where("NOT isTemporary").count() == 6


def test_a_stop_leaves_readable_tables(spark, job, monkeypatch):
    run, tables = job
    run([1])
    for step in ("materialize_native_table", "build_day_partitioned_table", "publish_table"):
        with monkeypatch.context() as patch:
            patch.setattr(warehouse, step, lambda *args: (_ for _ in ()).throw(KeyboardInterrupt()))
            with pytest.raises(KeyboardInterrupt):
                run([2])
        assert [spark.table(t).count() for t in tables] == [1, 1, 1]
