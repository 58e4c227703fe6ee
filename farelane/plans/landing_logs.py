"""Operational logs: file landing attempts and scheduled load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.tables import read_table


def landing_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: distinct attempts, whether it landed, its size and first and last try."""
    ok = F.col("status") == "ok"
    return (read_table(spark, data_dir, "file_landings").groupBy("file_name")
            .agg(F.min("taxi_type").alias("taxi_type"), F.min("source_month").alias("source_month"),
                 F.count_distinct("attempt").alias("attempts"),
                 F.coalesce(F.max(ok), F.lit(False)).alias("landed"),
                 F.max(F.when(ok, F.col("byte_count"))).alias("byte_count"),
                 F.min("landed_at").alias("first_try"), F.max("landed_at").alias("last_try")))


LANDING_ATTEMPT_SUMMARY_SQL = """
SELECT file_name, MIN(taxi_type) AS taxi_type, MIN(source_month) AS source_month,
       COUNT(DISTINCT attempt) AS attempts, COALESCE(BOOL_OR(status = 'ok'), FALSE) AS landed,
       MAX(byte_count) FILTER (WHERE status = 'ok') AS byte_count,
       MIN(landed_at) AS first_try, MAX(landed_at) AS last_try
FROM file_landings GROUP BY 1
"""


def audit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected files with no successful landing, with attempts and the last attempt's status."""
    latest = F.max_by("status", F.struct("attempt", "landed_at", "landing_id"))
    return (read_table(spark, data_dir, "file_landings").groupBy("file_name")
            .agg(F.min("taxi_type").alias("taxi_type"), F.min("source_month").alias("source_month"),
                 F.count_distinct("attempt").alias("attempts"), latest.alias("last_status"),
                 F.count_if(F.col("status") == "ok").alias("_ok"))
            .where(F.col("_ok") == 0).drop("_ok"))


AUDIT_LANDING_SQL = """
SELECT file_name, MIN(taxi_type) AS taxi_type, MIN(source_month) AS source_month,
       COUNT(DISTINCT attempt) AS attempts,
       arg_max(status, (attempt, landed_at, landing_id)) AS last_status
FROM file_landings GROUP BY 1 HAVING COUNT(*) FILTER (WHERE status = 'ok') = 0
"""


def normalized_state(col: str = "state"):
    """A run state trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def latest_load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi type and month: the latest run's state, the number of runs and whether any succeeded."""
    latest = F.max_by(normalized_state(), F.struct("started_at", "run_id"))
    return (read_table(spark, data_dir, "load_runs").groupBy("taxi_type", "logical_date")
            .agg(latest.alias("state"), F.count("*").alias("runs"),
                 F.coalesce(F.max(normalized_state() == "success"), F.lit(False)).alias("ever_succeeded")))


LATEST_LOAD_STATE_SQL = """
SELECT taxi_type, logical_date, lower(trim(arg_max(state, (started_at, run_id)))) AS state,
       COUNT(*) AS runs, COALESCE(BOOL_OR(lower(trim(state)) = 'success'), FALSE) AS ever_succeeded
FROM load_runs GROUP BY 1, 2
"""


def landing_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi type and month of the monthly CSV files: did the file land, and did a load succeed?

    ``status`` is ``complete`` (landed and loaded), ``landed_not_loaded`` (the
    file is in the raw area but no run succeeded), ``loaded_not_landed`` (a
    run succeeded with no successful landing logged) or ``missing`` (logged
    attempts, but neither happened).
    """
    landings = (read_table(spark, data_dir, "file_landings").where(F.col("file_name").endswith(".csv.gz"))
                .groupBy("taxi_type", "source_month")
                .agg(F.coalesce(F.max(F.col("status") == "ok"), F.lit(False)).alias("landed")))
    runs = (read_table(spark, data_dir, "load_runs")
            .groupBy("taxi_type", F.date_format("logical_date", "yyyy-MM").alias("source_month"))
            .agg(F.coalesce(F.max(normalized_state() == "success"), F.lit(False)).alias("loaded")))
    both = landings.join(runs, ["taxi_type", "source_month"], "full_outer")
    landed = F.coalesce(F.col("landed"), F.lit(False))
    loaded = F.coalesce(F.col("loaded"), F.lit(False))
    status = (F.when(landed & loaded, F.lit("complete")).when(landed, F.lit("landed_not_loaded"))
              .when(loaded, F.lit("loaded_not_landed")).otherwise(F.lit("missing")))
    return both.select("taxi_type", "source_month", landed.alias("landed"), loaded.alias("loaded"),
                       status.alias("status"))


LANDING_LOAD_RECONCILIATION_SQL = """
WITH l AS (SELECT taxi_type, source_month, COALESCE(BOOL_OR(status = 'ok'), FALSE) AS landed
           FROM file_landings WHERE file_name LIKE '%.csv.gz' GROUP BY 1, 2),
r AS (SELECT taxi_type, strftime(logical_date, '%Y-%m') AS source_month,
             COALESCE(BOOL_OR(lower(trim(state)) = 'success'), FALSE) AS loaded FROM load_runs GROUP BY 1, 2),
j AS (SELECT COALESCE(l.taxi_type, r.taxi_type) AS taxi_type, COALESCE(l.source_month, r.source_month) AS source_month,
             COALESCE(landed, FALSE) AS landed, COALESCE(loaded, FALSE) AS loaded
      FROM l FULL OUTER JOIN r ON l.taxi_type = r.taxi_type AND l.source_month = r.source_month)
SELECT *, CASE WHEN landed AND loaded THEN 'complete' WHEN landed THEN 'landed_not_loaded'
               WHEN loaded THEN 'loaded_not_landed' ELSE 'missing' END AS status FROM j
"""
