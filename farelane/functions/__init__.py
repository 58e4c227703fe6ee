"""Column expressions shared by the jobs: months, days, money and coercions."""

from farelane.functions.columns import (
    MONEY,
    as_money,
    bytes_to_mib,
    file_month,
    month_bounds,
    money_sum,
    to_day,
    ts,
)
from farelane.functions.coerce import coerce_nullable_int, normalize_datetimes

__all__ = [
    "MONEY",
    "as_money",
    "bytes_to_mib",
    "coerce_nullable_int",
    "file_month",
    "money_sum",
    "month_bounds",
    "normalize_datetimes",
    "to_day",
    "ts",
]
