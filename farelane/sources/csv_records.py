"""Raw CSV records: scanning files into records and classifying them against their header.

A *records* DataFrame has one row per CSV record of a file:
``(file_name, record_id, record_text)``, where ``record_id`` orders the
records of a file and the smallest id of a file is its header. Monthly CSV
files are turned into records by ``scan_csv_records``; an existing records
table can be used as is.

Classification is all JVM-side: the header's column names drive a
``from_csv`` parse of every record, the field count is taken from the text
with quoted fields removed, and each value is checked against its column's
type with anchored patterns and ``try_cast``. Every rule is a column
expression, so classification is a single narrow pass over the records;
only per-file figures are ever aggregated.

Dialect: comma separated; double quotes enclose a field and may hold commas
and line breaks; a doubled quote inside stands for one quote; blank records
are skipped; empty fields are null; a record with fewer fields than the
header is accepted with the missing fields null; one with more is rejected.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelane.session import ship_package
from farelane.sources.files import open_filesystem

# Patterns a non-empty field must match to be read as its column's type.
BIGINT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A complete quoted field (a quote opens one only at the start of a field);
# possessive quantifiers keep matching linear on long fields.
QUOTED_FIELD = r'(?<=^|,)"(?:[^"]++|"")*+"'

# Column types of the monthly trip CSV files, by column name. Columns whose
# name contains "datetime" are timestamps; names not listed are text.
BIGINT_COLUMNS = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "trip_type")
DOUBLE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                  "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
                  "congestion_surcharge", "airport_fee", "Airport_fee", "cbd_congestion_fee")

# Parser options: doubled quotes escape a quote, and the null token is a
# control character no text field holds, so an unquoted empty field reads
# as null while a quoted empty field ("") stays an empty string.
CSV_PARSE_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0001"}


def trip_column_type(name: str) -> str:
    """The Spark type a trip CSV column is loaded as."""
    if "datetime" in name:
        return "timestamp_ntz"
    if name in BIGINT_COLUMNS:
        return "bigint"
    if name in DOUBLE_COLUMNS:
        return "double"
    return "string"


def header_names(header_text: str) -> list[str]:
    """Column names of a header record, parsed with the same dialect as the data."""
    return next(csv.reader(io.StringIO(header_text)))


def field_count(text: Column) -> Column:
    """Number of fields of a record: commas outside quoted fields, plus one."""
    unquoted = F.regexp_replace(text, QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def is_blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


def value_fits(value: Column, type_name: str) -> Column:
    """True when a non-empty text value reads as ``type_name``."""
    if type_name == "bigint":
        return value.rlike(BIGINT_PATTERN) & value.try_cast("bigint").isNotNull()
    if type_name == "double":
        return value.rlike(DOUBLE_PATTERN)
    if type_name == "timestamp_ntz":
        return value.rlike(TIMESTAMP_PATTERN) & value.try_cast("timestamp_ntz").isNotNull()
    return F.lit(True)


def typed_value(value: Column, type_name: str) -> Column:
    if type_name == "string":
        return value
    return value.try_cast(type_name)


# ---------------------------------------------------------------------------
# Files to records
# ---------------------------------------------------------------------------

def scan_csv_records(spark: SparkSession, paths: list[str] | str, skip_header: bool = False) -> DataFrame:
    """Read CSV files (plain or gzip) as records ``(file_name, record_id, record_text)``.

    Spark's multi-line CSV reader finds the records. Its two columns hold
    timestamps in a form that no file uses, so every record counts as malformed
    and comes back with its exact text: quotes and quoted line breaks keep their
    form. Only two empty fields pass; their text is a comma. ``record_id``
    increases in file order and is unique; blank records are left out, and so is
    the first record of every file with ``skip_header``. A file is read by one task.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    records = (spark.read.schema("a timestamp_ntz, b timestamp_ntz, whole_record string")
               .option("timestampNTZFormat", "'\u0001'yyyy").option("columnNameOfCorruptRecord", "whole_record").option("mode", "PERMISSIVE")
               .option("header", skip_header).option("multiLine", True).option("escape", '"').option("nullValue", "\u0001")
               .option("maxCharsPerColumn", -1).csv(path_list))
    fields = F.concat_ws(",", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("a", "b")))
    text = F.regexp_replace(F.coalesce("whole_record", fields), r"(\r\n|\n|\r)\z", "")
    return records.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("record_id"),
                          text.alias("record_text"))


def _first_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        names = []
        for path in files["path"]:
            system, inner = open_filesystem(path)
            with system.open_input_stream(inner, compression="gzip" if inner.endswith(".gz") else None) as stream:
                records = csv.reader(io.TextIOWrapper(stream, encoding="utf-8", newline=""))
                names.append(next((r for r in records if r), []))
        yield pd.DataFrame({"path": files["path"], "names": names})


def files_by_header(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of each set of column names. Tasks read the first record of every file and nothing more."""
    ship_package(spark)
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(min(len(paths), spark.sparkContext.defaultParallelism))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in sorted(files.mapInPandas(_first_records, "path string, names array<string>").collect()):
        found.setdefault(tuple(row["names"]), []).append(row["path"])
    return {names: own for names, own in found.items() if names}


# ---------------------------------------------------------------------------
# Headers
# ---------------------------------------------------------------------------

def file_headers(records: DataFrame) -> list[Row]:
    """One row per file: file_name, header_id (the smallest id) and header, that record's text.

    Headers are metadata, a few thousand rows at most for years of monthly files.
    """
    return (records.groupBy("file_name").agg(F.min("record_id").alias("header_id"), F.min_by("record_text", "record_id").alias("header"))
            .where("header IS NOT NULL").collect())


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------

def parse_fields(records: DataFrame, names: list[str], null_markers: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``record_text`` into one text column per header name, plus ``_fields``.

    A field whose whole text is empty or a null marker, quoted or not, is null.

    The parse and the field count come out of a one-element ``explode``:
    filters on values derived from them cannot be pushed below a generator,
    so each record is parsed exactly once however often later rules refer
    to its fields.
    """
    schema = ", ".join(f"`c{i}` string" for i in range(len(names)))
    parse = F.struct(F.from_csv(F.col("record_text"), schema, CSV_PARSE_OPTIONS).alias("p"),
                     field_count(F.col("record_text")).alias("n"))
    exploded = records.select("*", F.explode(F.array(parse)).alias("_parse"))
    value = lambda i: F.col("_parse.p")[f"c{i}"]
    cols = [F.when(~value(i).isin("", *null_markers), value(i)).alias(f"_v{i}") for i in range(len(names))]
    return exploded.select(*[F.col(f"`{c}`") for c in records.columns],
                           F.col("_parse.n").alias("_fields"), *cols)


def read_csv_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """CSV files with a header as a table of text columns.

    An unquoted empty field is null; a quoted empty field stays an empty
    string, so text written by a CSV writer reads back unchanged. Files with
    different headers are combined by column name.
    """
    out = None
    for names, own in files_by_header(spark, [paths] if isinstance(paths, str) else list(paths)).items():
        schema = ", ".join(f"`c{i}` string" for i in range(len(names)))
        records = scan_csv_records(spark, own, skip_header=True).where(~is_blank(F.col("record_text")))
        parsed = records.select(F.explode(F.array(F.from_csv("record_text", schema, CSV_PARSE_OPTIONS))).alias("_p"))
        part = parsed.select(*[F.col("_p")[f"c{i}"].alias(n) for i, n in enumerate(names)])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return spark.createDataFrame([], "value string") if out is None else out


def classify_variant(records: DataFrame, names: list[str], type_of=trip_column_type, null_markers: tuple[str, ...] = ()) -> DataFrame:
    """Classify records sharing one header: accepted with typed values, or rejected with a reason.

    Output columns: file_name, record_id, accepted, reason, column_name, then
    one typed column per header name (null on rejected records).
    """
    types = [type_of(n) for n in names]
    parsed = parse_fields(records, names, null_markers)
    too_many = F.col("_fields") > F.lit(len(names))
    # Flat form of "first column, left to right, whose value does not fit":
    # one flag per column and array_position, not a chain of nested CASEs.
    flags = F.array(*[F.col(f"_v{i}").isNotNull() & ~value_fits(F.col(f"_v{i}"), t)
                      for i, t in enumerate(types)])
    first = F.array_position(flags, True)
    first_bad = F.when(first > 0, F.element_at(F.array(*[F.lit(n) for n in names]), first.cast("int")))
    reason = F.when(too_many, F.lit("too_many_fields")).when(first > 0, F.lit("bad_value"))
    # The verdict also comes out of a one-element generator, so a later
    # filter on it reads the computed value instead of re-running every check.
    verdict = F.struct(reason.alias("reason"), F.when(~too_many, first_bad).alias("column_name"))
    judged = (parsed.select("*", F.explode(F.array(verdict)).alias("_verdict"))
              .withColumn("reason", F.col("_verdict.reason"))
              .withColumn("column_name", F.col("_verdict.column_name")))
    accepted = F.col("reason").isNull()
    typed = [F.when(accepted, typed_value(F.col(f"_v{i}"), t)).alias(n)
             for i, (n, t) in enumerate(zip(names, types))]
    return judged.select("file_name", "record_id", accepted.alias("accepted"), "reason", "column_name", *typed)


def judged_records(records: DataFrame, headers: list[Row], type_of=trip_column_type) -> DataFrame:
    """Every data record with its verdict, in one scan whatever number of headers the files have.

    Columns: file_name, record_id, names (of its file's columns), _fields (how
    many it has), one text column ``_v0``, ``_v1`` ... per position, reason and
    column_name (null if accepted). What a value must read as is looked up by
    its position in the header.
    """
    layout = [(r["file_name"], r["header_id"], names, [type_of(n) for n in names]) for r in headers if (names := header_names(r["header"]))]
    width = max((len(names) for _, _, names, _ in layout), default=1)
    known = records.sparkSession.createDataFrame(layout, "file_name string, header_id long, names array<string>, types array<string>")
    data = records.join(known, "file_name").where((F.col("record_id") > F.col("header_id")) & ~is_blank(F.col("record_text")))
    parsed = parse_fields(data, [str(i) for i in range(width)])
    misfits = []
    for i in range(width):
        value, wanted = F.col(f"_v{i}"), F.get("types", F.lit(i))
        fits = F.lit(True)
        for type_name in ("bigint", "double", "timestamp_ntz"):
            fits = F.when(wanted == type_name, value_fits(value, type_name)).otherwise(fits)
        misfits.append(value.isNotNull() & ~fits)
    first = F.array_position(F.array(*misfits), True).cast("int")
    too_many = F.col("_fields") > F.size("names")
    # The verdict comes out of a one-element generator, so a later filter reads it instead of running every check again.
    verdict = F.struct(F.when(too_many, "too_many_fields").when(first > 0, "bad_value").alias("reason"),
                       F.when(~too_many & (first > 0), F.get("names", first - 1)).alias("column_name"))
    return (parsed.select("file_name", "record_id", "names", "_fields", *[f"_v{i}" for i in range(width)], F.explode(F.array(verdict)).alias("_verdict"))
            .select("*", "_verdict.*").drop("_verdict"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Every rejected record with its reason and, for bad values, the first failing column."""
    judged = judged_records(records, file_headers(records))
    return judged.where("reason IS NOT NULL").select("file_name", "record_id", "reason", "column_name")


def file_profile(records: DataFrame, budget: int = 1000) -> DataFrame:
    """Per file: data records, accepted, rejected, whether rejects exceed ``budget``, first rejected id."""
    headers = file_headers(records)
    bad = F.col("reason").isNotNull()
    per_file = judged_records(records, headers).groupBy("file_name").agg(
        F.count("*").alias("records"), F.count_if(~bad).alias("accepted"), F.count_if(bad).alias("rejected"),
        F.min(F.when(bad, F.col("record_id"))).alias("first_rejected_id"))
    # Files holding only a header have no data records; they still get a row.
    number = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    files = records.sparkSession.createDataFrame([(r["file_name"],) for r in headers], "file_name string")
    return files.join(per_file, "file_name", "left").select(
        "file_name", *(number(c).alias(c) for c in ("records", "accepted", "rejected")), (number("rejected") > budget).alias("over_budget"),
        "first_rejected_id")


#: What a value may read as. A missing value leaves everything open, and ``NO_VALUE`` tells that there was none at all.
AS_BIGINT, AS_DOUBLE, AS_TIMESTAMP, NO_VALUE = 1, 2, 4, 8


def detect_schema(records: DataFrame) -> DataFrame:
    """Per file and column: the first of bigint, double, timestamp_ntz, string every value fits.

    Values considered are the non-empty fields of data records with no more
    fields than the header. Each gives a mask of the types it reads as, and
    ``bit_and`` leaves those that all values of a file and position share.
    """
    headers = file_headers(records)
    judged = judged_records(records, headers)
    positions = [c for c in judged.columns if c.startswith("_v")]

    def mask(name: str) -> Column:
        value = F.col(name)
        flags = [F.when(value_fits(value, t), bit).otherwise(0) for t, bit in (("bigint", AS_BIGINT), ("double", AS_DOUBLE), ("timestamp_ntz", AS_TIMESTAMP))]
        return F.when(value.isNull(), AS_BIGINT | AS_DOUBLE | AS_TIMESTAMP | NO_VALUE).otherwise(flags[0] + flags[1] + flags[2])

    masks = (judged.where(F.col("_fields") <= F.size("names")).select("file_name", *(mask(c).alias(c) for c in positions))
             .groupBy("file_name").agg(F.array(*(F.bit_and(c) for c in positions)).alias("masks")))
    names = records.sparkSession.createDataFrame(
        [(r["file_name"], header_names(r["header"])) for r in headers], "file_name string, names array<string>")
    # Files whose data records all have too many fields still list their columns.
    columns = names.join(masks, "file_name", "left").select("file_name", "masks", F.posexplode("names").alias("at", "column_name"))
    common = F.coalesce(F.get("masks", F.col("at")), F.lit(NO_VALUE))
    detected = F.when(common.bitwiseAND(NO_VALUE) > 0, "string")
    for type_name, bit in (("bigint", AS_BIGINT), ("double", AS_DOUBLE), ("timestamp_ntz", AS_TIMESTAMP)):
        detected = detected.when(common.bitwiseAND(bit) > 0, type_name)
    return columns.select("file_name", "column_name", (F.col("at") + 1).alias("position"), detected.otherwise("string").alias("detected_type"))
