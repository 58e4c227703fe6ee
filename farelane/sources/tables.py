"""Reading the loaded tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import file_month
from farelane.session import table_path

# Pickup and drop-off timestamp columns of each taxi type's schema.
TRIP_TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))


def trips_with_type(spark: SparkSession, data_dir: str, columns: list[str],
                    taxi_types: tuple[str, ...] = ("yellow", "green")) -> DataFrame:
    """Both trip tables stacked with ``taxi_type`` and ``source_file``.

    ``columns`` may use the neutral names ``pickup_datetime`` and
    ``dropoff_datetime``, which map to each type's own timestamp columns.
    Each branch reads only the columns asked for. Reports group by
    ``source_file`` and derive the file month on their aggregated rows
    (``with_file_month``), so no per-trip string parsing is needed.
    """
    parts = []
    for taxi in taxi_types:
        pickup, dropoff = TRIP_TIME_COLUMNS[taxi]
        rename = {"pickup_datetime": pickup, "dropoff_datetime": dropoff}
        trips = read_table(spark, data_dir, f"{taxi}_trips")
        cols = [F.col(rename.get(c, c)).alias(c) for c in columns if c != "source_file"]
        parts.append(trips.select(F.lit(taxi).alias("taxi_type"), "source_file", *cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_file_month(df: DataFrame) -> DataFrame:
    """Replace ``source_file`` with ``source_month`` (``YYYY-MM`` from the file name)."""
    return df.withColumn("source_month", file_month("source_file")).drop("source_file")
