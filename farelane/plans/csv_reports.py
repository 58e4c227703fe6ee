"""Reports over raw CSV records of the monthly trip files: rejects, per-file profile, detected types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources import csv_records
from farelane.sources.tables import read_table

TRIP_FILE = r"^(yellow|green)_tripdata_\d{4}-\d{2}\.csv(\.gz)?$"


def trip_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the monthly trip CSV files (the zone lookup file excluded)."""
    return read_table(spark, data_dir, "csv_records").where(F.col("file_name").rlike(TRIP_FILE))


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record: too many fields, or the first column whose value has the wrong type."""
    return csv_records.rejected_records(trip_file_records(spark, data_dir))


def csv_file_profile(spark: SparkSession, data_dir: str, budget: int = 1000) -> DataFrame:
    """Per trip file: data records, accepted, rejected, over budget, first rejected record id."""
    return csv_records.file_profile(trip_file_records(spark, data_dir), budget)


def csv_schema_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip file and column: the narrowest type every value fits."""
    return csv_records.detect_schema(trip_file_records(spark, data_dir))
