"""Data-quality jobs over the trip tables: durations, copies, nulls, names, quarantine.

Checks that need every column (copies, null counts) are single aggregate
passes: ``groupBy`` with partial aggregation collapses repeated rows
map-side, so even one row repeated across a third of the table becomes a
handful of partial counts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import as_money, file_month
from farelane.plans.common import yellow, zones
from farelane.session import work_dir
from farelane.sinks.tables import write_parquet

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows and trips with negative, zero, over-a-day or unknown durations."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return (yellow(spark, data_dir).groupBy("source_file")
            .agg(F.count("*").alias("rows"),
                 F.count_if(dropoff < pickup).alias("negative"),
                 F.count_if(dropoff == pickup).alias("zero"),
                 F.count_if(dropoff > pickup + F.expr("INTERVAL 24 HOURS")).alias("over_day"),
                 F.count_if(pickup.isNull() | dropoff.isNull()).alias("unknown")))


TRIP_DURATION_OUTLIERS_SQL = """
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR) AS over_day,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS unknown
FROM yellow_trips GROUP BY 1
"""


def duplicate_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows, distinct rows and surplus copies (null equals null, 0 equals -0)."""
    trips = yellow(spark, data_dir)
    copies = trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
    return (copies.groupBy("source_file")
            .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
            .withColumn("surplus_copies", F.col("rows") - F.col("distinct_rows")))


YELLOW_DOUBLE_COLUMNS = [
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
]
YELLOW_OTHER_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "source_file",
]
# Adding 0.0 turns -0.0 into 0.0, so copies compare doubles by value.
DUPLICATE_ROW_SUMMARY_SQL = (
    "SELECT source_file, SUM(c)::BIGINT AS rows, COUNT(*) AS distinct_rows, "
    "(SUM(c) - COUNT(*))::BIGINT AS surplus_copies FROM (SELECT source_file, COUNT(*) AS c FROM (SELECT "
    + ", ".join([f'"{c}"' for c in YELLOW_OTHER_COLUMNS] + [f'"{c}" + 0.0 AS "{c}"' for c in YELLOW_DOUBLE_COLUMNS])
    + " FROM yellow_trips) GROUP BY " + ", ".join(f'"{c}"' for c in YELLOW_OTHER_COLUMNS + YELLOW_DOUBLE_COLUMNS)
    + ") GROUP BY 1"
)


def distinct_rows(trips: DataFrame) -> DataFrame:
    """Rows equal in every column collapse into one; nothing else is merged."""
    return trips.dropDuplicates()


def dedupe_trips(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the yellow trip table with exact repeated rows collapsed; return the written table."""
    target = target or work_dir(spark, "yellow_trips_deduplicated")
    return write_parquet(distinct_rows(yellow(spark, data_dir)), target)


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"

NULL_PROFILE_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]


def null_profile(trips: DataFrame, group: str = "source_file") -> DataFrame:
    """Nulls per ``group`` value and column; NaN is a value, not a null.

    One aggregate pass computes every column's count; the narrow result is
    then unpivoted into one row per (group, column).
    """
    columns = [c for c in trips.columns if c != group]
    counts = trips.groupBy(group).agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
    return (counts.select(group, "rows", F.inline(pairs))
            .select(group, "column_name", "null_rows", "rows"))


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per monthly file and column of the yellow trip table."""
    return null_profile(yellow(spark, data_dir))


TRIP_NULL_PROFILE_SQL = "WITH counts AS (SELECT source_file, COUNT(*) AS rows, " + ", ".join(
    f'COUNT(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in NULL_PROFILE_COLUMNS
) + " FROM yellow_trips GROUP BY 1) " + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, \"{c}\" AS null_rows, rows FROM counts"
    for c in NULL_PROFILE_COLUMNS)


def zone_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names held by two or more ids (they merge when grouping by name)."""
    return (zones(spark, data_dir).where(F.col("Zone").isNotNull())
            .groupBy("Zone")
            .agg(F.count_distinct("LocationID").alias("ids"),
                 F.min("LocationID").alias("min_id"), F.max("LocationID").alias("max_id"))
            .where(F.col("ids") >= 2))


ZONE_NAME_COLLISIONS_SQL = """
SELECT Zone, COUNT(DISTINCT LocationID) AS ids, MIN(LocationID) AS min_id, MAX(LocationID) AS max_id
FROM zone_lookup WHERE Zone IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT LocationID) >= 2
"""

QUARANTINE_REASONS = ("dropoff_before_pickup", "outside_file_month", "negative_total", "unknown_zone")


def quarantine_reason(trips: DataFrame, zone_table: DataFrame, pickup: str = PICKUP,
                      dropoff: str = DROPOFF) -> DataFrame:
    """Add ``reason``: the first broken rule, or null for a valid row.

    Rules in order: drop-off before pickup (or either null); pickup outside
    the month named by ``source_file``; total below zero or null; a zone id
    null or without a zone row. Zone membership is a broadcast left join
    against the checked-size id list, so the fact table is not shuffled.
    """
    known = (zone_table.where(F.col("LocationID").isNotNull())
                              .select(F.col("LocationID").alias("_known")).distinct())
    pu = known.select(F.col("_known").alias("_pu_known"))
    do = known.select(F.col("_known").alias("_do_known"))
    flagged = (trips.join(pu, trips["PULocationID"] == pu["_pu_known"], "left")
               .join(do, trips["DOLocationID"] == do["_do_known"], "left"))
    start = F.to_timestamp_ntz(F.concat(file_month("source_file"), F.lit("-01 00:00:00")))
    end = start + F.expr("INTERVAL 1 MONTH")
    p, d = F.col(pickup), F.col(dropoff)
    rules: list[tuple[str, Column]] = [
        ("dropoff_before_pickup", p.isNull() | d.isNull() | (d < p)),
        ("outside_file_month", start.isNull() | (p < start) | (p >= end)),
        ("negative_total", F.col("total_amount").isNull() | (F.col("total_amount") < 0)),
        ("unknown_zone", F.col("_pu_known").isNull() | F.col("_do_known").isNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return flagged.select(*[F.col(f"`{c}`") for c in trips.columns], reason.alias("reason"))


def split_valid_and_quarantine(spark: SparkSession, trips: DataFrame, zone_table: DataFrame,
                               target: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined rows in one pass under ``target``; return both tables.

    Every row is judged once and written to the ``outcome=valid`` or
    ``outcome=quarantine`` folder of the same write, so valid plus
    quarantined rows are exactly the input even if executors are lost
    mid-job (the write commits whole or not at all).
    """
    judged = quarantine_reason(trips, zone_table)
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    judged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(target)
    written = spark.read.parquet(target)
    valid = written.where(F.col("outcome") == "valid").drop("outcome", "reason")
    quarantine = written.where(F.col("outcome") == "quarantine").drop("outcome")
    return valid, quarantine


def quarantine_invalid_trips(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split yellow trips into a valid table and a quarantine table; return the quarantined rows."""
    target = target or work_dir(spark, "yellow_trips_quarantine")
    _, quarantine = split_valid_and_quarantine(spark, yellow(spark, data_dir), zones(spark, data_dir), target)
    return quarantine


QUARANTINE_INVALID_TRIPS_SQL = """
WITH k AS (SELECT DISTINCT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL),
t AS (SELECT y.*,
        CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01 00:00:00' AS TIMESTAMP) AS ms,
        y.PULocationID IN (SELECT LocationID FROM k) AS pu_ok,
        y.DOLocationID IN (SELECT LocationID FROM k) AS do_ok
      FROM yellow_trips y)
SELECT * EXCLUDE (ms, pu_ok, do_ok, reason), reason FROM (
  SELECT *, CASE
    WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
         OR tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
    WHEN ms IS NULL OR tpep_pickup_datetime < ms OR tpep_pickup_datetime >= ms + INTERVAL 1 MONTH
         THEN 'outside_file_month'
    WHEN total_amount IS NULL OR total_amount < 0 THEN 'negative_total'
    WHEN pu_ok IS NOT TRUE OR do_ok IS NOT TRUE THEN 'unknown_zone'
  END AS reason FROM t) WHERE reason IS NOT NULL
"""


FARE_COMPONENTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                   "congestion_surcharge", "Airport_fee"]


def fare_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: trips whose total differs from the sum of its fare components.

    Components are added exactly as two-decimal values with a missing
    component counted as zero; ``max_gap`` is the largest absolute
    difference in the file.
    """
    components = None
    for c in FARE_COMPONENTS:
        part = F.coalesce(as_money(c), F.lit(0).cast("decimal(20,2)"))
        components = part if components is None else components + part
    gap = F.abs(as_money("total_amount") - components)
    return (yellow(spark, data_dir).groupBy("source_file")
            .agg(F.count("*").alias("rows"), F.count_if(gap != 0).alias("mismatched"),
                 F.max(gap).cast("double").alias("max_gap")))


FARE_COMPONENT_CHECK_SQL = "SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE g <> 0) AS mismatched, " \
    "MAX(g)::DOUBLE AS max_gap FROM (SELECT source_file, abs(CAST(total_amount AS DECIMAL(20,2)) - (" + " + ".join(
        f'COALESCE(CAST("{c}" AS DECIMAL(20,2)), 0)' for c in FARE_COMPONENTS) + ")) AS g FROM yellow_trips) GROUP BY 1"
