"""Token counts of the documents in flat token files that have no index.

Such a file holds the token ids of many documents, one after another, each
document followed by an end-of-document id. Files are cut into blocks of fixed
size and every block is searched for that id at once. A document that crosses
blocks is put together by a running sum over the blocks of its file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.session import checkpoint_dir, ship_package

BLOCK_TOKENS = 1 << 22


def _read_range(path: str, offset: int, size: int) -> bytes:
    system, inner = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path) if ":" in path else f"file://{path}")
    with system.open_input_file(inner) as file:
        file.seek(offset)
        return file.read(size)


def scan_blocks(spark: SparkSession, folder: str, end_id: int, token_type: str, block_tokens: int) -> DataFrame:
    """One row per block: path, block, ends (tokens since the last end, at each end) and rest (tokens after the last end)."""
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    last = F.floor((F.col("length") - 1) / (block_tokens * width))
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = _read_range(path, block * block_tokens * width, block_tokens * width)
                tokens = np.frombuffer(raw, token_type, len(raw) // width)
                at = np.flatnonzero(tokens == end_id)
                ends = np.diff(at, prepend=-1) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64())),
                     pa.array([len(tokens) - (at[-1] + 1 if len(at) else 0)], pa.int64())], names=["path", "block", "ends", "rest"])

    return blocks.repartition("path", "block").mapInArrow(scan, "path string, block bigint, ends array<bigint>, rest bigint")


def count_document_tokens(spark: SparkSession, folder: str, end_id: int, token_type: str = "<u2",
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in the token files of ``folder``: path, document, n_tokens and closed.

    ``document`` numbers the documents of a file from 0. ``n_tokens`` leaves out
    the end-of-document id, so an empty document has 0. Tokens after the last
    end form a document that is not ``closed``. Empty files have no documents,
    and an odd byte at the end of a file is ignored.
    """
    ship_package(spark)
    checkpoint_dir(spark)
    blocks = scan_blocks(spark, folder, end_id, token_type, block_tokens).checkpoint()
    in_file = Window.partitionBy("path").orderBy("block")
    # Blocks between two ends form a run; what a run has gathered so far belongs to the next document that ends.
    facts = (blocks.select("path", "block", "rest", F.size("ends").alias("n_ends"))
             .withColumn("run", F.sum((F.col("n_ends") > 0).cast("int")).over(in_file))
             .withColumn("gathered", F.sum("rest").over(Window.partitionBy("path", "run").orderBy("block")))
             .select("path", "block", "gathered", F.coalesce(F.lag("gathered").over(in_file), F.lit(0)).alias("carried"),
                     (F.sum("n_ends").over(in_file) - F.col("n_ends")).alias("before"), F.sum("n_ends").over(in_file).alias("upto"),
                     F.lead("block").over(in_file).isNull().alias("is_last")))
    closed = (blocks.select("path", "block", F.posexplode("ends").alias("at", "tokens")).join(facts, ["path", "block"])
              .select("path", (F.col("before") + F.col("at")).alias("document"),
                      (F.col("tokens") + F.when(F.col("at") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"), F.lit(True).alias("closed")))
    unfinished = facts.where("is_last and gathered > 0").select(
        "path", F.col("upto").alias("document"), F.col("gathered").alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.union(unfinished)
