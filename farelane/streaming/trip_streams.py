"""Structured Streaming jobs over monthly yellow trip files arriving in a folder.

Every query keeps its progress (source offsets, committed batches, and
aggregation state) in a checkpoint folder, so a stopped or failed query
restarts where it left off:

* ``start_file_ingest`` appends each arriving file's rows to a
  month-partitioned Parquet table through the file sink, whose commit log
  makes each file's rows visible exactly once and never partially;
* ``start_running_totals`` keeps running aggregates in the state store and
  publishes the small result table (one row per key) after every batch into
  a folder of its own, an idempotent write, so a replayed batch cannot count
  a row twice and readers always see a complete result;
* ``start_quarantine_router`` judges each row with the batch quarantine
  rules and writes every micro-batch to a folder named by its batch id,
  with overwrite, so a replay replaces rather than duplicates its output;
* ``start_hourly_windows`` counts pickups per zone in hourly event-time
  windows, dropping rows that arrive after the watermark has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelane.functions.columns import file_month, money_sum, ts, wall_seconds
from farelane.operators.joins import zone_attributes
from farelane.plans.quality import quarantine_reason
from farelane.sinks.conf import session_conf

MONTH_COLUMN = "source_month"


def read_trip_stream(spark: SparkSession, folder: str, schema: StructType,
                     files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, with the arriving file's name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder).withColumn("_file_name", F.col("_metadata.file_name"))


def start_file_ingest(spark: SparkSession, folder: str, schema: StructType, target: str, checkpoint: str,
                      files_per_batch: int = 1) -> StreamingQuery:
    """Append each arriving monthly file to ``target``, partitioned by the month in its name."""
    rows = read_trip_stream(spark, folder, schema, files_per_batch)
    out = rows.withColumn(MONTH_COLUMN, file_month("_file_name")).drop("_file_name")
    return (out.writeStream.format("parquet").option("path", target)
            .option("checkpointLocation", checkpoint).partitionBy(MONTH_COLUMN)
            .outputMode("append").start())


def _publish_result(target: str):
    """Write each batch's full result to its own ``batch_id=N`` folder under ``target``.

    A replayed batch overwrites its own folder, and readers take the newest
    committed folder, so they never see a half-written result. The folder of
    the previous batch written by this same query run is removed afterwards.
    """
    from farelane.sources.files import open_filesystem

    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{target.rstrip('/')}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        for old in written:
            if old != folder:
                filesystem, local = open_filesystem(old)
                filesystem.delete_dir(local)
        written[:] = [folder]
    return write


def month_counts(trips: DataFrame) -> DataFrame:
    """Running trips per monthly file."""
    return trips.groupBy("source_file").agg(F.count("*").alias("trips"))


def zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running trips and exact revenue per pickup zone name (unknown ids drop out)."""
    dim = zone_attributes(zones, "pickup")
    named = trips.join(dim, trips["PULocationID"] == dim["pickup_id"], "inner")
    return named.groupBy("pickup_zone").agg(F.count("*").alias("trips"),
                                            money_sum("total_amount").alias("revenue"))


def _state_partitions(spark: SparkSession, state_partitions: int | None) -> dict[str, str]:
    """Shuffle partitions for a stateful query; fixed in its checkpoint when it first starts.

    Defaults to the cluster's default parallelism: the state of these
    queries holds one row per key, so a session-wide count sized for batch
    shuffles would only add empty state-store tasks to every micro-batch.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(n)}


def start_running_totals(aggregated: DataFrame, target: str, checkpoint: str,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``aggregated`` (a streaming aggregate) up to date in the Parquet table ``target``."""
    spark = aggregated.sparkSession
    with session_conf(spark, _state_partitions(spark, state_partitions)):
        return (aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                .foreachBatch(_publish_result(target)).start())


def read_running_totals(spark: SparkSession, target: str) -> DataFrame:
    """The newest committed result of a running-totals query."""
    all_batches = spark.read.parquet(target)
    latest = all_batches.agg(F.max("batch_id")).scalar()
    df = all_batches.where(F.col("batch_id") == latest).drop("batch_id")
    if "revenue" in df.columns:
        df = df.withColumn("total_revenue", F.col("revenue").cast("double")).drop("revenue")
    return df


def _route(valid_root: str, quarantine_root: str, columns: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = batch.persist()
        try:
            (judged.where(F.col("reason").isNull()).select(*columns)
             .write.mode("overwrite").parquet(f"{valid_root}/batch_id={batch_id}"))
            (judged.where(F.col("reason").isNotNull()).select(*columns, "reason")
             .write.mode("overwrite").parquet(f"{quarantine_root}/batch_id={batch_id}"))
        finally:
            judged.unpersist()
    return write


def start_quarantine_router(trips: DataFrame, zones: DataFrame, valid_root: str, quarantine_root: str,
                            checkpoint: str) -> StreamingQuery:
    """Route each streaming trip to the valid or the quarantine table with the batch rules."""
    columns = [c for c in trips.columns if not c.startswith("_")]
    judged = quarantine_reason(trips.select(*columns), zones)
    return (judged.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_route(valid_root, quarantine_root, columns)).start())


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    """All rows written by the router into ``root`` (every batch folder)."""
    return spark.read.parquet(root).drop("batch_id")


EPOCH = "1970-01-01 00:00:00"


def hourly_windows(trips: DataFrame, watermark: str = "1 hour", time_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Pickups per zone in hourly event-time windows; rows later than the watermark are dropped.

    Watermarks need an instant. Wall-clock times are read as if the clock ran in
    UTC, whatever the session's time zone, so every day has 24 windows. If the
    rows name their monthly ``source_file``, pickups after the end of its month
    are left out: a single wrong date in the future would otherwise move the
    watermark past all trips that follow.
    """
    if "source_file" in trips.columns:
        next_month = F.add_months(F.to_date(F.concat(file_month("source_file"), F.lit("-01"))), 1)
        trips = trips.where(F.coalesce(F.col(time_column) < next_month.cast("timestamp_ntz"), F.lit(True)))
    event = trips.withColumn("_event_time", F.timestamp_micros((wall_seconds(ts(EPOCH), time_column) * 1_000_000).cast("bigint")))
    wall = lambda instant: ts(EPOCH) + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))
    return (event.withWatermark("_event_time", watermark)
            .groupBy(F.window("_event_time", "1 hour").alias("window"), "PULocationID")
            .agg(F.count("*").alias("trips"))
            .select(wall(F.col("window.start")).alias("window_start"), wall(F.col("window.end")).alias("window_end"), "PULocationID", "trips"))


def start_hourly_windows(trips: DataFrame, target: str, checkpoint: str, watermark: str = "1 hour",
                         state_partitions: int | None = None) -> StreamingQuery:
    """Append each hourly window to ``target`` once the watermark has passed its end."""
    spark = trips.sparkSession
    with session_conf(spark, _state_partitions(spark, state_partitions)):
        return (hourly_windows(trips, watermark).writeStream.format("parquet").option("path", target)
                .option("checkpointLocation", checkpoint).outputMode("append").start())
