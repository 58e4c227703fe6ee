"""Joins of trip facts to the zone dimension.

Fact tables are aggregated by zone id *before* the join, so the join sees at
most one row per id (or id pair) and hot ids are absorbed by the partial
aggregation instead of skewing a join task. Spark broadcasts the zone table
while its size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_attributes(zones: DataFrame, prefix: str, attributes: tuple[str, ...] = ("Zone",),
                    key: str = "LocationID") -> DataFrame:
    """Zone rows keyed by ``<prefix>_id`` with attributes renamed ``<prefix>_<attr>``.

    Rows with a null id can never match and are dropped before the join.
    """
    cols = [F.col(key).alias(f"{prefix}_id")]
    cols += [F.col(a).alias(f"{prefix}_{a.lower()}") for a in attributes]
    return zones.where(F.col(key).isNotNull()).select(*cols)


def join_zone(facts: DataFrame, zones: DataFrame, fact_key: str, prefix: str,
              attributes: tuple[str, ...] = ("Zone",), how: str = "inner") -> DataFrame:
    """Attach zone attributes to ``facts`` by ``fact_key``; inner drops unknown ids."""
    dim = zone_attributes(zones, prefix, attributes)
    joined = facts.join(dim, facts[fact_key] == dim[f"{prefix}_id"], how)
    return joined.drop(f"{prefix}_id")
