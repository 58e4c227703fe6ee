"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.session import checkpoint_dir


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """For each node ``big`` the lowest ``small`` it is linked to."""
    return links.groupBy("big").agg(F.min("small").alias("lowest"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Node and the smallest node it can reach, for every node that has a link.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its lowest neighbour, then links its smaller neighbours to
    the lowest of them. The table never holds more links than at the start, and
    a node with many links is combined before it is shuffled. Each step is
    checkpointed, so a lost executor costs one step.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest(left, right).alias("big"), F.least(left, right).alias("small"))
             .where("big > small").distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
        lowest = _lowest_neighbours(both).select("big", F.least("big", "lowest").alias("lowest"))
        # One row per link comes out of this join, so repeated rows can wait for the end of the step.
        links = (both.where("small > big").join(lowest, "big").select(F.col("small").alias("big"), F.col("lowest").alias("small"))
                 .where("big > small"))
        lowest = _lowest_neighbours(links)
        links = (links.join(lowest, "big").select(F.col("small").alias("big"), F.col("lowest").alias("small"))
                 .union(lowest).where("big > small").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("big").alias("node"), F.col("small").alias("component")).union(
                links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct())
        state = now


def joined_components(groups: DataFrame, links: DataFrame, left: str, right: str) -> DataFrame:
    """The components in ``groups`` (node, component) after more ``links``, which connect them or further nodes.

    Only links between different components are followed.
    """
    for side in (left, right):
        named = groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
        links = links.join(named, side, "left").withColumn(f"{side}_component", F.coalesce(f"{side}_component", side))
    above = connected_components(links.select(f"{left}_component", f"{right}_component"), f"{left}_component", f"{right}_component")
    moved = groups.join(above.select(F.col("node").alias("component"), F.col("component").alias("lowest")), "component", "left")
    new = above.join(groups, "node", "left_anti")
    return moved.select("node", F.coalesce("lowest", "component").alias("component")).union(new.select("node", "component"))
