"""Scalar column helpers.

Money is summed as ``decimal(20,2)``: trip amounts carry two decimals, and a
decimal sum is exact and independent of partition order, which a double sum
is not. Results are cast back to ``double`` at the end of a job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
MONTH_IN_NAME = r"(\d{4}-\d{2})"


def ts(text: str) -> Column:
    """A ``timestamp_ntz`` literal, folded to a constant so filters push down."""
    return F.lit(text).cast("timestamp_ntz")


def wall_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from one ``timestamp_ntz`` to another, as a clock without time zone or summer time counts them."""
    gap = (F.col(end) if isinstance(end, str) else end) - (F.col(start) if isinstance(start, str) else start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    return part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND").cast("double")


def as_money(col: Column | str) -> Column:
    """A money column as an exact two-decimal value."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column; stays decimal so partial sums can be re-summed."""
    return F.sum(as_money(col))


def file_month(col: Column | str = "source_file") -> Column:
    """``YYYY-MM`` taken from a monthly file name such as ``yellow_tripdata_2024-03.parquet``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, MONTH_IN_NAME, 1), F.lit(""))


def to_day(col: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(col)


def month_bounds(month: str) -> tuple[str, str]:
    """Half-open ``[first instant, first instant of next month)`` of ``YYYY-MM``."""
    year, mon = (int(p) for p in month.split("-"))
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return f"{start} 00:00:00", f"{end} 00:00:00"


def bytes_to_mib(col: Column | str) -> Column:
    """Bytes to MiB, rounded half up to two decimals; whole numbers throughout, so it rounds once."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("div", c.cast("bigint") * 200 + 1048576, F.lit(2097152)) / 100
