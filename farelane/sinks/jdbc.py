"""Writing a loaded table to a relational database over JDBC.

The rows are written by the executors in batches (``batchsize`` rows per
round trip). ``connections`` caps how many tasks write at once, since a
database accepts far fewer concurrent writers than a cluster has tasks;
the rows are coalesced, not shuffled, to that many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def database_ready(df: DataFrame) -> DataFrame:
    """Zone-less timestamps as plain timestamps, which every JDBC dialect maps."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampNTZType):
            c = c.cast("timestamp").alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 10_000,
               connections: int = 8, properties: dict[str, str] | None = None) -> None:
    """Replace (``overwrite``) or extend (``append``) ``table`` with the rows of ``df``."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    writer = (database_ready(df).write.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("numPartitions", str(connections)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
