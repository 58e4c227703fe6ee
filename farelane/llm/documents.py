"""What the document operators share: reading tables, labelled samples and passes over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.session import ship_package, table_path


ROWS_AT_ONCE = 1_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the corpus tables; ships this package to the executors on first use."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in one of ``folds`` parts, by the CRC-32 of its id written as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents (doc_id, label), the same ones on every run.

    Null ids and labels are left out; an id with several labels keeps the lowest.
    The bound makes the result safe to broadcast.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return (known.groupBy("doc_id").agg(F.min(label).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))


def arrow_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of ``ROWS_AT_ONCE`` rows, so that what is derived from them stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(begin, ROWS_AT_ONCE)


def plainly_named(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id, text, source and lang renamed to ``own_`` and a number.

    Any column name may then be used in a stage, also one that holds a dot or
    that the stage gives to a column of its own. ``toDF(*docs.columns)`` undoes it.
    """
    return docs.toDF(*(name if name in ("doc_id", "text", "source", "lang") else f"own_{i}" for i, name in enumerate(docs.columns)))


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], dict[str, np.ndarray | pa.Array]], schema: str,
              keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every document plus what ``compute`` derives from its whole text.

    ``schema`` names and types the derived columns in order. Other columns of
    ``docs`` are not read, so their names cannot clash.
    """
    ship_package(docs.sparkSession)
    sent = docs.select(*keep) if "text" in keep else docs.select(*keep, "text")
    at = sent.columns.index("text")
    fields = StructType([*sent.schema.fields[: len(keep)], *StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_parts(batches):
            derived = compute(batch.column(at))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(pa.array(v) if isinstance(v, np.ndarray) else v for v in derived.values())],
                names=[*keep, *derived])

    return sent.mapInArrow(run, fields)


def keep_texts(docs: DataFrame, passes: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The documents, with all their columns, whose text ``passes``; needs no join."""
    ship_package(docs.sparkSession)
    plain = plainly_named(docs)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_parts(batches):
            yield batch.filter(pa.array(passes(batch.column(at))))

    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
