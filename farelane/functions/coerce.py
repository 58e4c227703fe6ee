"""Tolerant type coercions used when loading files.

Bad values become null and the row stays; ANSI casts would throw, so every
conversion goes through ``try_cast``-style expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EXACT = "decimal(38,18)"


def coerce_nullable_int(col: Column | str) -> Column:
    """Text to a nullable whole number.

    After trimming blanks, a number with a whole value becomes that number,
    however it is written (``12``, ``12.0``, ``1e2``). Other text is null. A
    number that is not whole, or does not fit 64 bits, fails the query: it is an
    id that would otherwise be lost or changed.
    """
    text = F.trim((F.col(col) if isinstance(col, str) else col).cast("string"))
    exact = text.try_cast(EXACT)
    whole = exact.try_cast("bigint")
    # A value too small for the exact form reads as zero, though its digits are not.
    lost = (exact == 0) & text.rlike(r"^[^eE]*[1-9]")
    fits = F.coalesce((whole.cast(EXACT) == exact) & ~lost, F.lit(False))
    refused = F.raise_error(F.concat(F.lit("not a whole 64-bit number: "), text)).cast("bigint")
    return F.when(text.rlike(NUMBER), F.when(fits, whole).otherwise(refused))


def normalize_datetimes(df: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Parse every column whose name contains ``datetime`` (case-sensitive).

    Text becomes ``timestamp_ntz``; text that is no valid timestamp becomes
    null and the row stays. Columns that already hold timestamps are made
    zone-less. ``formats`` adds explicit patterns tried before the ISO cast.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        c = F.col(f"`{name}`")
        if "datetime" not in name:
            out.append(c)
            continue
        if isinstance(field.dataType, T.TimestampNTZType):
            out.append(c)
        elif isinstance(field.dataType, (T.TimestampType, T.DateType)):
            out.append(c.cast("timestamp_ntz").alias(name))
        else:
            text = c.cast("string")
            parsed = [F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz") for fmt in formats or []]
            parsed.append(text.try_cast("timestamp_ntz"))
            out.append(F.coalesce(*parsed).alias(name))
    return df.select(*out)
