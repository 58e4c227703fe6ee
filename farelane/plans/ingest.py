"""Ingesting single files into replaced tables: a monthly trip file and the zone lookup CSV.

The reader is chosen by the file's suffix (``.parquet`` or ``.csv.gz``,
case-sensitive); anything else is refused before any table is touched.
CSV text is read as strings and typed afterwards: columns whose name
contains ``datetime`` are parsed as zone-less timestamps, bad values
becoming null; the other columns get the type declared for trip files or the
narrowest type all their values fit, found with one aggregate pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelane.functions.coerce import coerce_nullable_int, normalize_datetimes
from farelane.sinks.tables import replace_table
from farelane.sources.csv_records import BIGINT_COLUMNS, BIGINT_PATTERN, DOUBLE_COLUMNS, DOUBLE_PATTERN, read_csv_text

DECLARED_TYPES = {c: "double" for c in DOUBLE_COLUMNS} | {c: "bigint" for c in (*BIGINT_COLUMNS, "passenger_count")} | {"store_and_fwd_flag": "string"}


class UnsupportedFileType(ValueError):
    """The file's suffix names no supported reader."""


@dataclass
class IngestResult:
    table: DataFrame
    rows_written: int


def infer_column_types(df: DataFrame, skip: set[str]) -> dict[str, str]:
    """The type each text column is loaded as.

    Columns of the trip files have the types declared for them, whatever a
    month happens to hold, as long as all values fit. Other columns get the
    narrowest of bigint, double and string; one with no values is double.
    """
    names = [c for c in df.columns if c not in skip]
    aggs = []
    for i, name in enumerate(names):
        v = F.col(f"`{name}`")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.every(F.when(v.isNotNull(), v.rlike(BIGINT_PATTERN))).alias(f"b{i}"),
                 F.every(F.when(v.isNotNull(), v.rlike(DOUBLE_PATTERN))).alias(f"d{i}")]
    if not aggs:
        return {}
    row = df.agg(*aggs).first()
    types = {}
    for i, name in enumerate(names):
        fitting = [t for t, fits in (("bigint", row[f"b{i}"]), ("double", row[f"d{i}"]), ("string", True)) if fits is not False]
        declared = DECLARED_TYPES.get(name)
        types[name] = declared if declared in fitting else "double" if row[f"n{i}"] == 0 else fitting[0]
    return types


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly trip file by suffix, with datetime columns parsed."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".parquet"):
        df = spark.read.parquet(path)
    elif name.endswith(".csv.gz"):
        text = read_csv_text(spark, path)
        datetimes = {c for c in text.columns if "datetime" in c}
        types = infer_column_types(text, datetimes)
        df = text.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                           for c in text.columns])
    else:
        raise UnsupportedFileType(f"no reader for {name!r}: expected .parquet or .csv.gz")
    return normalize_datetimes(df)


def write_counted(df: DataFrame, table: str) -> IngestResult:
    """Replace ``table`` with ``df`` and report the number of rows written, counted during the write."""
    observed = Observation("rows_written")
    written = replace_table(df.observe(observed, F.count(F.lit(1)).alias("rows")), table)
    return IngestResult(table=written, rows_written=int(observed.get["rows"]))


def ingest_trip_file(spark: SparkSession, path: str, table: str) -> IngestResult:
    """Load one monthly trip file into ``table``, replacing it."""
    return write_counted(read_trip_file(spark, path), table)


def read_zone_csv(spark: SparkSession, path: str, key: str = "LocationID") -> DataFrame:
    """The zone lookup CSV: text kept exactly, ``key`` made a nullable whole number."""
    text = read_csv_text(spark, path)
    return text.select(*[coerce_nullable_int(F.col(f"`{c}`")).alias(c) if c == key else F.col(f"`{c}`")
                         for c in text.columns])


def ingest_zone_lookup(spark: SparkSession, path: str, table: str) -> IngestResult:
    """Load the zone lookup CSV into ``table``, replacing it."""
    return write_counted(read_zone_csv(spark, path), table)


def zone_snapshot_changes(current: DataFrame, new: DataFrame, key: str = "LocationID",
                          attributes: tuple[str, ...] = ("Borough", "Zone", "service_zone")) -> DataFrame:
    """Ids only in ``current`` (removed), only in ``new`` (added) or differing (changed).

    Text compares exactly and nulls equal each other; rows with a null id
    cannot be matched and are reported as ``null_id``.
    """
    def keyed(df, prefix):
        return df.where(F.col(key).isNotNull()).select(
            F.col(key).alias("LocationID"), *[F.col(a).alias(f"{prefix}_{a}") for a in attributes],
            F.lit(True).alias(f"{prefix}_present"))
    cur, nxt = keyed(current, "cur"), keyed(new, "new")
    joined = cur.join(nxt, "LocationID", "full_outer")
    differs = None
    for a in attributes:
        d = ~F.col(f"cur_{a}").eqNullSafe(F.col(f"new_{a}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("new_present").isNull(), F.lit("removed"))
              .when(F.col("cur_present").isNull(), F.lit("added"))
              .when(differs, F.lit("changed")))
    # An id written twice in a file (such as 12 and 12.0) still gets one row.
    matched = (joined.select("LocationID", change.alias("change")).where(F.col("change").isNotNull())
               .dropDuplicates())
    nulls = (current.where(F.col(key).isNull()).select(F.lit(None).cast("bigint").alias("LocationID"))
             .unionByName(new.where(F.col(key).isNull()).select(F.lit(None).cast("bigint").alias("LocationID")))
             .withColumn("change", F.lit("null_id")))
    return matched.unionByName(nulls)
