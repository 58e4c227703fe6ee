"""Table writers.

All tables are Parquet. Writes go through Spark's committer, so a failed or
retried task never leaves a partial file in the final location, and a lost
executor only re-runs its tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sinks.conf import session_conf


def balanced_for_partitioned_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by the partition columns for writing, with skew handled at runtime.

    The ``rebalance`` hint shuffles by the partition columns and lets
    adaptive execution split a partition value that is much larger than the
    rest (a hot month or day is written by several tasks, as several files)
    and merge small ones, so files come out of a reasonable size.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return a fresh read of what was written."""
    out = df
    if partition_by:
        out = balanced_for_partitioned_write(out, partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, optionally rooted at a shared ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None, properties: dict[str, str] | None = None,
                  balanced: bool = True) -> DataFrame:
    """Replace managed table ``name`` with the rows of ``df`` and return the table.

    The rows are written to a new table, which takes over the name once it is
    complete. A failing query leaves the old table as it was. Rows that are
    already laid out for their partitions are written as they are with
    ``balanced=False``.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex[:12]
    fresh, former = f"{name}_new_{mark}", f"{name}_old_{mark}"
    out = df
    if partition_by and balanced:
        out = balanced_for_partitioned_write(out, partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Partitions are found by listing the table's folder, so they move with it when the name changes.
    with session_conf(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}):
        writer.saveAsTable(fresh)
    for key, value in (properties or {}).items():
        spark.sql(f"ALTER TABLE {fresh} SET TBLPROPERTIES ('{key}' = '{value}')")
    replaces = spark.catalog.tableExists(name)
    if replaces:
        spark.sql(f"ALTER TABLE {name} RENAME TO {former}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
    if replaces:
        spark.sql(f"DROP TABLE {former}")
    return spark.table(name)


#: Tables that grow by whole files are partitioned by the file each row came from.
FILE_COLUMN = "source_file"


def create_empty_table(spark: SparkSession, name: str, columns: str) -> DataFrame:
    """Replace ``name`` by an empty table that grows by whole files (``append_files``).

    ``columns`` is a DDL list. The table ``<name>_files`` records which files
    have been appended, with their row counts.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}_files")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}, {FILE_COLUMN} string) USING parquet PARTITIONED BY ({FILE_COLUMN})")
    spark.sql(f"CREATE TABLE {name}_files ({FILE_COLUMN} string, rows bigint) USING parquet")
    return spark.table(name)


def append_files(rows: DataFrame, name: str) -> DataFrame:
    """Append the rows of files that ``name`` does not hold yet; return the table.

    ``rows`` names each row's file in ``source_file``. A file counts as appended
    once it is recorded in ``<name>_files``, after its rows are written. A try
    that stopped before that leaves rows behind that the next one replaces, so
    no file is ever held twice. Files without rows are not recorded.
    """
    spark = rows.sparkSession
    # The list of files is read before the write, so that later reads of it cannot change what is being written.
    done = [r[0] for r in spark.table(f"{name}_files").select(FILE_COLUMN).collect()]
    new = rows.where(~F.col(FILE_COLUMN).isin(done)) if done else rows
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        balanced_for_partitioned_write(new.select(spark.table(name).columns), [FILE_COLUMN]).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    # Only files of this call are recorded: rows of an earlier, unfinished try may still lack some of their file.
    written = new.select(FILE_COLUMN).distinct().join(spark.table(name), FILE_COLUMN).groupBy(FILE_COLUMN).agg(F.count("*").alias("rows"))
    written.write.insertInto(f"{name}_files")
    return spark.table(name)
