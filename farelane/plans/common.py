"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.tables import read_table


def yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips")


def green(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup")
