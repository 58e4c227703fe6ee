"""Loading Parquet files whose columns changed name, type, order or number over time into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import file_month
from farelane.sinks.tables import FILE_COLUMN, append_files, create_empty_table

YELLOW_COLUMNS = {
    "VendorID": "bigint", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz", "passenger_count": "bigint",
    "trip_distance": "double", "RatecodeID": "bigint", "store_and_fwd_flag": "string", "PULocationID": "bigint", "DOLocationID": "bigint",
    "payment_type": "bigint", "fare_amount": "double", "extra": "double", "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double",
    "improvement_surcharge": "double", "total_amount": "double", "congestion_surcharge": "double", "Airport_fee": "double",
    "cbd_congestion_fee": "double",
}


def _sources(rows: DataFrame, columns: dict[str, str]) -> dict[str, tuple[Column, str]]:
    """The column of ``rows``, with its type, for every target column it has; names match whatever their case."""
    own = {name.lower(): (F.col(f"`{name}`"), kind) for name, kind in rows.dtypes}
    return {name: own[name.lower()] for name in columns if name.lower() in own}


def columns_at_fault(files: dict[str, DataFrame], columns: dict[str, str]) -> dict[str, str]:
    """For each file with a value that its target column can't hold, the first such column.

    Only columns stored as another type are read, all files in one job.
    """
    checks = []
    for name, rows in files.items():
        changed = {c: (value, kind) for c, (value, kind) in _sources(rows, columns).items() if kind != columns[c]}
        if changed:
            lost = {c: value.isNotNull() & ~F.coalesce(value.try_cast(columns[c]).try_cast(kind) == value, F.lit(False)) for c, (value, kind) in changed.items()}
            found = F.coalesce(*(F.when(F.max(flag), c) for c, flag in lost.items()))
            checks.append(rows.agg(found.alias("column")).select(F.lit(name).alias("file"), "column"))
    return {r["file"]: r["column"] for r in reduce(DataFrame.unionByName, checks).where("column IS NOT NULL").collect()} if checks else {}


def merge_files(spark: SparkSession, paths: list[str], table: str, columns: dict[str, str]) -> dict[str, str]:
    """Append Parquet files to a table with ``columns`` and ``source_month``; return the files left out.

    Columns match by name, ignoring case, and values keep their value: 2.0 becomes
    2 in a whole-number column. A column that a file lacks is null in its rows. A
    file with a value that doesn't fit adds no rows and is returned with the
    column at fault. Files that the table already holds are not added again.
    """
    files = {path.rstrip("/").rsplit("/", 1)[1]: spark.read.parquet(path) for path in paths}
    left_out = columns_at_fault(files, columns)
    parts = []
    for name, rows in files.items():
        if name not in left_out:
            sources = _sources(rows, columns)
            typed = [(sources[c][0].cast(kind) if c in sources else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()]
            parts.append(rows.select(*typed, file_month(F.lit(name)).alias("source_month"), F.lit(name).alias(FILE_COLUMN)))
    if parts:
        append_files(reduce(DataFrame.unionByName, parts), table)
    return left_out


def merge_yellow_files(spark: SparkSession, paths: list[str], table: str) -> dict[str, str]:
    """Replace ``table`` by the rows of monthly yellow files of any edition; return the files left out."""
    create_empty_table(spark, table, ", ".join(f"`{c}` {kind}" for c, kind in YELLOW_COLUMNS.items()) + ", source_month string")
    return merge_files(spark, paths, table, YELLOW_COLUMNS)
