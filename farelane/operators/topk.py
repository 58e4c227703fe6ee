"""Top-k selection with explicit tie and null rules.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so nothing unbounded is gathered.

``first_per_group`` ranks rows inside groups with a window. Jobs call it
only on aggregated data (one row per day, zone or zone pair), where a
group holds at most as many rows as the dimension has members, never on
raw trips, so a hot group cannot pile raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order when ties are broken)."""
    return df.orderBy(*order).limit(k)


def first_per_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """One row per group: the first under ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
