"""Plan shapes that matter at scale: pruning, pushdown, broadcast joins and top-k."""

from __future__ import annotations

import contextlib
import io
import uuid

from pyspark.sql import functions as F

from farelane.plans import layouts, trip_reports
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_revenue_zones_plan(spark):
    df = trip_reports.top_revenue_zones(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text
    assert "BroadcastHashJoin" in text
    # Only the two trip columns the report needs are read.
    assert "ReadSchema: struct<PULocationID:bigint,total_amount:double>" in text
    assert "ReadSchema: struct<LocationID:bigint,Zone:string>" in text


def test_month_filter_is_pushed_to_the_scan(spark):
    from farelane.plans import green_questions
    text = plan_text(green_questions.short_trip_count(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2025-11-01T00:00)" in text
    assert "LessThan(lpep_pickup_datetime,2025-12-01T00:00)" in text


def test_day_partition_pruning_and_inclusive_bounds(spark, scratch):
    db = f"lay_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/wh'")
    rows = [(1, "2024-03-15 00:00:00"), (2, "2024-03-15 00:00:01"), (3, "2024-02-29 23:59:59"),
            (4, "2024-03-01 00:00:00"), (5, "2024-03-10 12:00:00")]
    df = spark.createDataFrame(rows, "VendorID long, t string").select(
        "VendorID", F.col("t").cast("timestamp_ntz").alias("tpep_dropoff_datetime"))
    df.write.saveAsTable(f"{db}.native")
    layouts.build_day_partitioned_table(spark, f"{db}.native", f"{db}.by_day")
    got = layouts.vendors_in_range(spark, f"{db}.by_day")
    assert sorted(r[0] for r in got.collect()) == [1, 4, 5]
    plain = layouts.vendors_in_range(spark, f"{db}.native")
    assert sorted(r[0] for r in plain.collect()) == [1, 4, 5]
    text = plan_text(got)
    assert "PartitionFilters: [isnotnull(dropoff_day" in text
    assert "dropoff_day#" in text and "<= 2024-03-15" in text


def test_larger_day_tables_get_more_writers(spark, scratch, monkeypatch):
    monkeypatch.setattr(layouts, "WRITER_ROWS", 20)
    db = f"lay_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/wh'")
    # Made-up trips, a minute apart, all on one day.
    time = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id").cast("int"))
    spark.range(600).select("id", (F.col("id") % 2).alias("VendorID"), time.alias("tpep_dropoff_datetime")).write.saveAsTable(f"{db}.native")
    table = layouts.build_day_partitioned_table(spark, f"{db}.native", f"{db}.by_day")
    rows = [r["count"] for r in table.groupBy("_metadata.file_path").count().collect()]
    assert sum(rows) == 600 and len(rows) > 20 and max(rows) <= 40
    assert table.select("id").distinct().count() == 600


def test_external_table_keeps_files_and_sees_new_ones(spark, scratch):
    import os
    import shutil
    folder = os.path.join(scratch, "landed")
    spark.range(5).coalesce(1).write.parquet(os.path.join(scratch, "one"))
    part = [f for f in os.listdir(os.path.join(scratch, "one")) if f.endswith(".parquet")][0]
    os.makedirs(folder)
    shutil.copy(os.path.join(scratch, "one", part), os.path.join(folder, "m1.parquet"))
    name = f"default.ext_{uuid.uuid4().hex[:8]}"
    assert layouts.build_external_table(spark, name, f"{folder}/*.parquet").count() == 5
    shutil.copy(os.path.join(scratch, "one", part), os.path.join(folder, "m2.parquet"))
    assert layouts.read_external_table(spark, name).count() == 10
    spark.sql(f"DROP TABLE {name}")
    assert sorted(os.listdir(folder)) == ["m1.parquet", "m2.parquet"]


def test_row_count_comes_from_footers(spark, scratch):
    from farelane.sinks.conf import session_conf
    path = f"{scratch}/counted"
    spark.range(1234).repartition(3).write.parquet(path)
    assert layouts.footer_row_count(spark, path) == 1234
    with session_conf(spark, layouts.FOOTER_COUNT_CONF):
        text = plan_text(spark.read.parquet(path).agg(F.count("*")))
    assert "PushedAggregation: [COUNT(*)]" in text
    # The session's own settings are restored afterwards.
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")
    name = f"default.cnt_{uuid.uuid4().hex[:8]}"
    spark.range(77).write.saveAsTable(name)
    assert layouts.table_row_count(spark, name).first()[0] == 77
