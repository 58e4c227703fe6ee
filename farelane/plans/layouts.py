"""Table layouts: external, native (managed) and day-partitioned trip tables.

* An external table names a set of landed Parquet files by pattern; no data
  is copied and dropping the table keeps the files.
* A native table is a managed Parquet copy, independent of later file changes.
* The day-partitioned table stores one folder per drop-off day, range-
  partitioned on (day, vendor, drop-off time) so that a hot day is split
  over several writers and files, and sorted by vendor inside each file so
  Parquet min/max statistics skip row groups for vendor filters. The table
  records which timestamp the day column derives from, so a time-range read
  can add the matching day bounds and get partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import bytes_to_mib, money_sum, ts
from farelane.plans.common import yellow
from farelane.sinks.conf import session_conf
from farelane.sinks.tables import replace_table

TIME_COLUMN_PROPERTY = "farelane.time_column"
DAY_COLUMN_PROPERTY = "farelane.day_column"
#: Rows that one task sorts and writes, about; a larger table gets more tasks than the session's shuffle partitions.
WRITER_ROWS = 1_000_000


def build_external_table(spark: SparkSession, name: str, pattern: str) -> DataFrame:
    """(Re)define ``name`` over the files matching ``pattern`` without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (path '{pattern}')")
    return read_external_table(spark, name)


def read_external_table(spark: SparkSession, name: str) -> DataFrame:
    """Read an external table, re-listing its files so newly landed files are included."""
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def materialize_native_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy table ``source`` into managed table ``target``, replacing any earlier copy."""
    return replace_table(spark.table(source), target)


def build_day_partitioned_table(spark: SparkSession, source: str, target: str,
                                time_column: str = "tpep_dropoff_datetime", day_column: str = "dropoff_day",
                                cluster_by: str = "VendorID") -> DataFrame:
    """Materialise ``source`` as ``target``, partitioned by the day of ``time_column``.

    Rows are range-partitioned on (day, cluster key, time), so each writer
    holds a contiguous slice and no single day or key has to fit one task,
    then sorted by the same keys inside each file. The number of writers
    grows with the table (``WRITER_ROWS``), so their slices don't.
    """
    rows = spark.table(source).withColumn(day_column, F.to_date(time_column))
    order = [day_column, cluster_by, time_column]
    writers = -(-rows.count() // WRITER_ROWS)
    # Without a number, adaptive execution merges the slices of a small table.
    slices = [writers] if writers > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    laid_out = rows.repartitionByRange(*slices, *order).sortWithinPartitions(*order)
    replace_table(laid_out, target, partition_by=[day_column], balanced=False)
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{TIME_COLUMN_PROPERTY}' = '{time_column}', "
              f"'{DAY_COLUMN_PROPERTY}' = '{day_column}')")
    return spark.table(target)


def read_time_range(spark: SparkSession, table: str, time_column: str, low: str, high: str) -> DataFrame:
    """Rows of ``table`` with ``low <= time_column <= high`` (inclusive timestamps).

    When the table records that a day partition column derives from
    ``time_column``, the day bounds are added as well, which Spark turns into
    ``PartitionFilters`` so only the touched day folders are listed and read.
    The exact timestamp filter is always kept: day bounds alone would keep
    the whole last day.
    """
    df = spark.table(table)
    exact = (F.col(time_column) >= ts(low)) & (F.col(time_column) <= ts(high))
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    day_column = props.get(DAY_COLUMN_PROPERTY)
    if day_column and props.get(TIME_COLUMN_PROPERTY) == time_column:
        low_day = dt.date.fromisoformat(low[:10])
        high_day = dt.date.fromisoformat(high[:10])
        exact = exact & F.col(day_column).between(F.lit(low_day), F.lit(high_day))
    return df.where(exact)


def vendors_in_range(spark: SparkSession, table: str, low: str = "2024-03-01 00:00:00",
                     high: str = "2024-03-15 00:00:00", same_as: str | None = None) -> DataFrame:
    """Distinct vendors with drop-offs in ``[low, high]``; a date as ``high`` means its midnight.

    With ``same_as`` another layout of the same trips is asked too, and a
    different answer fails the query.
    """
    vendors = lambda name: read_time_range(spark, name, "tpep_dropoff_datetime", low, high).select("VendorID").distinct()
    if same_as is None:
        return vendors(table)
    both = vendors(table).withColumn("tables", F.lit(1)).unionByName(vendors(same_as).withColumn("tables", F.lit(2)))
    found = both.groupBy("VendorID").agg(F.sum("tables").alias("tables"))
    only_one = F.raise_error(F.lit(f"{table} and {same_as} hold different vendors")).cast("bigint")
    return found.select(F.when(F.col("tables") == 3, F.col("VendorID")).otherwise(only_one).alias("VendorID"))


# Reading Parquet with the V2 source and aggregate pushdown lets COUNT(*)
# be answered from file footers (``PushedAggregation: [COUNT(*)]``).
FOOTER_COUNT_CONF = {"spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
                     "spark.sql.parquet.aggregatePushdown": "true"}


def table_location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def footer_row_count(spark: SparkSession, path: str) -> int:
    """Rows of the Parquet files under ``path``, summed from their footers; no data page is read."""
    with session_conf(spark, FOOTER_COUNT_CONF):
        return spark.read.parquet(path).agg(F.count("*")).first()[0]


def table_row_count(spark: SparkSession, table: str) -> DataFrame:
    """Row count of a Parquet table, answered from file metadata whatever the file layout."""
    location = table_location(spark, table)
    if location is None:
        return spark.table(table).agg(F.count("*").alias("total_rows"))
    return spark.createDataFrame([(footer_row_count(spark, location),)], "total_rows bigint")


def distinct_pickup_ids(df: DataFrame) -> DataFrame:
    return df.agg(F.count_distinct("PULocationID").alias("n"))


def distinct_external_vs_native(spark: SparkSession, external: str, native: str) -> DataFrame:
    """Distinct non-null pickup zone ids on the external and the native table, side by side."""
    ext = distinct_pickup_ids(read_external_table(spark, external)).scalar()
    nat = distinct_pickup_ids(spark.table(native)).scalar()
    return spark.range(1).select(ext.alias("external_count"), nat.alias("native_count"))


def layout_summary(df: DataFrame, layout: str) -> DataFrame:
    """Rows, distinct pickup ids, zero fares and exact revenue of one layout."""
    return df.agg(F.lit(layout).alias("layout"), F.count("*").alias("rows"),
                  F.count_distinct("PULocationID").alias("distinct_pu"),
                  F.count_if(F.col("fare_amount") == 0).alias("zero_fares"),
                  money_sum("total_amount").cast("double").alias("total_revenue"))


def layout_agreement_check(spark: SparkSession, external: str, native: str, partitioned: str) -> DataFrame:
    """One summary row per layout; equal rows show the layouts agree."""
    return (layout_summary(read_external_table(spark, external), "external")
            .unionByName(layout_summary(spark.table(native), "native"))
            .unionByName(layout_summary(spark.table(partitioned), "partitioned")))


def overwrite_month(spark: SparkSession, table: str, month: str, rows: DataFrame,
                    month_column: str = "source_month") -> DataFrame:
    """Replace partition ``month`` of ``table`` with ``rows``; other months stay as they are.

    A static partition overwrite: every row gets ``month`` whatever its
    timestamps, and an empty ``rows`` leaves the month empty (a dynamic
    overwrite would keep the old rows of a month it writes nothing to).
    """
    columns = [c for c in spark.table(table).columns if c != month_column]
    view = f"_farelane_month_{month.replace('-', '_')}"
    rows.select(*[F.col(f"`{c}`") for c in columns]).createOrReplaceTempView(view)
    select = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({month_column} = '{month}') SELECT {select} FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table)


def reload_month_from_file(spark: SparkSession, table: str, month: str, path: str) -> DataFrame:
    """Replace ``month`` of a month-partitioned table with the rows of a corrected Parquet file."""
    return overwrite_month(spark, table, month, spark.read.parquet(path))


def column_size_profile(trips: DataFrame, columns: list[str], day_column_source: str,
                        low_day: str, high_day: str) -> DataFrame:
    """Logical bytes (8 per row) of ``columns`` over all rows and over a day range.

    One aggregate pass counts both scopes; the byte figures follow from the
    counts, mirroring how a warehouse prices a scan of fixed-width columns.
    """
    day = F.to_date(day_column_source)
    in_range = day.between(F.lit(dt.date.fromisoformat(low_day)), F.lit(dt.date.fromisoformat(high_day)))
    counts = trips.agg(F.count("*").alias("all"), F.count_if(in_range).alias("range"))
    scopes = F.array(F.struct(F.lit("all").alias("scope"), F.col("all").alias("rows")),
                     F.struct(F.lit("range").alias("scope"), F.col("range").alias("rows")))
    names = F.array(*[F.lit(c) for c in columns])
    out = counts.select(F.inline(scopes)).select("scope", "rows", F.explode(names).alias("column_name"))
    bytes_ = F.col("rows") * F.lit(8)
    return out.select("scope", "column_name", "rows", bytes_.alias("bytes"),
                      bytes_to_mib(bytes_).alias("mib"))


def yellow_column_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical bytes of four yellow columns, overall and for drop-offs 1-15 March 2024."""
    return column_size_profile(yellow(spark, data_dir),
                               ["PULocationID", "VendorID", "fare_amount", "tpep_dropoff_datetime"],
                               "tpep_dropoff_datetime", "2024-03-01", "2024-03-15")


COLUMN_SIZE_PROFILE_SQL = """
WITH c AS (SELECT COUNT(*) AS a,
                  COUNT(*) FILTER (WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01'
                                   AND DATE '2024-03-15') AS r FROM yellow_trips),
s AS (SELECT 'all' AS scope, a AS rows FROM c UNION ALL SELECT 'range', r FROM c),
n AS (SELECT unnest(['PULocationID', 'VendorID', 'fare_amount', 'tpep_dropoff_datetime']) AS column_name)
SELECT scope, column_name, rows, rows * 8 AS bytes, (rows * 1600 + 1048576) // 2097152 / 100.0 AS mib
FROM s, n
"""

