"""One table of all trips, grown file by file from monthly CSV and Parquet files of both taxi types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import file_month
from farelane.plans.csv_loads import replace_rejects, staged_csv_files, taxi_type_of
from farelane.sinks.tables import FILE_COLUMN, append_files, create_empty_table
from farelane.sources.tables import TRIP_TIME_COLUMNS

#: Field texts that common data tools write for a missing value.
NULL_MARKERS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
                "None", "n/a", "nan", "null")

HISTORY_COLUMNS = {
    "taxi_type": "string", "source_month": "string", "VendorID": "bigint", "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz", "PULocationID": "bigint", "DOLocationID": "bigint", "passenger_count": "double",
    "trip_distance": "double", "RatecodeID": "bigint", "store_and_fwd_flag": "string", "payment_type": "bigint", "fare_amount": "double",
    "extra": "double", "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double", "improvement_surcharge": "double",
    "total_amount": "double", "congestion_surcharge": "double",
}


def history_rows(trips: DataFrame, taxi_type: str, file_name: str) -> DataFrame:
    """Trips of one taxi type with the columns of the history; ``file_name`` names the column with each row's file."""
    times = dict(zip(("pickup_datetime", "dropoff_datetime"), TRIP_TIME_COLUMNS[taxi_type], strict=True))
    made = {"taxi_type": taxi_type_of(file_name), "source_month": file_month(file_name)}
    return trips.select(*(made.get(c, F.col(times.get(c, c))).cast(t).alias(c) for c, t in HISTORY_COLUMNS.items()), F.col(file_name).alias(FILE_COLUMN))


def build_trip_history(spark: SparkSession, csv_files: dict[str, list[str]], parquet_files: dict[str, list[str]], table: str,
                       rejects_tables: dict[str, str], budget: int = 1000) -> list[str]:
    """Replace ``table`` by an empty one, then append every file; return the names of CSV files over the budget.

    Files are given per taxi type. A CSV field that holds a null marker is null.
    Rejected records go to each type's own table, and a file with more than
    ``budget`` of them adds no rows. To go on after a stop, call
    ``append_trip_files``: it skips the files that the table already holds.
    """
    create_empty_table(spark, table, ", ".join(f"`{c}` {t}" for c, t in HISTORY_COLUMNS.items()))
    return append_trip_files(spark, csv_files, parquet_files, table, rejects_tables, budget)


def append_trip_files(spark: SparkSession, csv_files: dict[str, list[str]], parquet_files: dict[str, list[str]], table: str,
                      rejects_tables: dict[str, str], budget: int = 1000) -> list[str]:
    """Append the files that ``table`` does not hold yet; return the names of CSV files over the budget."""
    over_budget = []
    for taxi_type, paths in csv_files.items():
        with staged_csv_files(spark, paths, budget, null_markers=NULL_MARKERS) as staged:
            append_files(history_rows(staged.accepted(), taxi_type, "file_name"), table)
            replace_rejects(spark, rejects_tables[taxi_type], staged)
            over_budget += [r["file_name"] for r in staged.failed]
    for taxi_type, paths in parquet_files.items():
        trips = spark.read.parquet(*paths).withColumn("file_name", F.col("_metadata.file_name"))
        append_files(history_rows(trips, taxi_type, "file_name"), table)
    return sorted(over_budget)
