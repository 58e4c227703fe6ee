"""Publishing the trip tables: land the monthly files, build all layouts, then switch the names to them.

A published name is a view of a table that was built under a name of its own.
Replacing the view is a single catalog change, so readers see the old tables or
the new ones, and a job that stops on the way leaves the old ones in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.plans.landing import land_files
from farelane.plans.layouts import build_day_partitioned_table, build_external_table, materialize_native_table

TABLE_PROPERTY = "farelane.published_table"


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"].startswith("farelane.")}


def publish_table(spark: SparkSession, name: str, table: str) -> None:
    """Make ``name`` show the rows of ``table``, and drop the table that it showed before."""
    former = _properties(spark, name).get(TABLE_PROPERTY) if spark.catalog.tableExists(name) else None
    properties = _properties(spark, table) | {TABLE_PROPERTY: table}
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS SELECT * FROM {table}")
    if former and former != table:
        spark.sql(f"DROP TABLE IF EXISTS {former}")


def publish_trip_tables(spark: SparkSession, pattern: str, external: str, native: str, by_day: str) -> None:
    """Build the external, native and day-partitioned tables from the files matching ``pattern``, then publish all three."""
    mark = uuid.uuid4().hex[:12]
    tables = {name: f"{name}_{mark}" for name in (external, native, by_day)}
    build_external_table(spark, tables[external], pattern)
    materialize_native_table(spark, tables[external], tables[native])
    build_day_partitioned_table(spark, tables[native], tables[by_day])
    for name, table in tables.items():
        publish_table(spark, name, table)


def publish_trip_warehouse(spark: SparkSession, manifest: DataFrame, raw_root: str, status_path: str, tables: tuple[str, str, str],
                           **landing) -> DataFrame:
    """Land every file of ``manifest``, rebuild the three ``tables`` from what has landed, and report each file.

    ``tables`` names the external, native and day-partitioned table; further
    arguments go to ``land_files``. Columns: file_name, object_path, attempts,
    status and rows (0 for a missing file). If nothing lands, the tables stay as they are.
    """
    status = land_files(spark, manifest, raw_root, status_path, **landing)
    landed, root = sorted(r[0] for r in status.where("status = 'landed'").select("object_path").collect()), raw_root.rstrip("/")
    zero = F.lit(0).cast("bigint")
    if not landed:
        return status.select("file_name", "object_path", "attempts", "status", zero.alias("rows"))
    # The pattern lists the landed files, so others below the root don't get into the tables.
    publish_trip_tables(spark, f"{root}/{{{','.join(landed)}}}", *tables)
    held = spark.read.parquet(*(f"{root}/{path}" for path in landed)).groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("rows"))
    return status.join(held, "file_name", "left").select("file_name", "object_path", "attempts", "status", F.coalesce("rows", zero).alias("rows"))
