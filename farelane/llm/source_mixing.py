"""Entropy balancing: how often to take each document so that groups of documents reach their target sizes.

Every document has a size in words and belongs to one group per balanced column,
such as its source and its language. Rates stay as close as possible to one, in
relative entropy counted per word, while the words of each group add up to its
target. The solution is a rate of ``exp(sum of the multipliers of its groups)``
per document. Newton steps on the convex dual find the multipliers; each step
sums gradient and Hessian over all documents in Spark.

Rates are then rounded to whole copies. Documents of the same groups and length
are interchangeable, so the number of extra copies is settled per length, from
long to short, and each length makes up for the rounding of the longer ones.
What remains is less than one short document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.documents import map_texts, plainly_named, read_table
from farelane.llm.textarrays import text_blocks, words
from farelane.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 50
#: No multiplier moves further in one Newton step.
LONGEST_STEP = 2.0
#: Sums may miss their targets by this share of all words.
TOLERANCE = 1e-10
#: Documents of one group and length are dealt over this many parts, so copies of one text don't meet in one task.
PARTS = 1024


def _word_counts(texts) -> dict[str, np.ndarray]:
    parts = [np.bincount(words(block)[2], minlength=block.n_texts) for block in text_blocks(texts)]
    return {"size": np.concatenate(parts) if parts else np.zeros(0, np.int64)}


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table with one row per source (source, source_size).

    Sources in code point order, null last, get the weights in turn and share
    ``total_share`` of all words by them. No target exceeds ``most_copies``
    times its source; what that cuts off goes to the others by weight.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * F.lit(float(most_copies))
    weighed = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
               .withColumn("limit", limit))
    # Full sources come first in order of limit per weight; the first that stays below its limit sets the level.
    before = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("limit").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(total_share)
    level = weighed.withColumn("level", (total - spent) / open_weight).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
    share = F.col("level") * F.col("weight")
    return level.select("source", "source_size", F.coalesce(F.least(share, "limit"), "limit").alias("target"))


def _solve(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a sparse symmetric system by conjugate gradients, scaled by its diagonal; of many solutions, one of the shortest."""
    n = len(right)
    scale = 1 / np.sqrt(np.maximum(np.bincount(rows[rows == columns], values[rows == columns], n), 1e-300))
    values, left = values * scale[rows] * scale[columns], right * scale
    x, way, square = np.zeros(n), left.copy(), left @ left
    enough = 1e-20 * square
    for _ in range(2 * n + 20):
        ahead = np.bincount(rows, values * way[columns], n)
        # A way that changes no sum belongs to targets that follow from each other.
        if square <= enough or way @ ahead <= 1e-12 * (way @ way):
            break
        length = square / (way @ ahead)
        x, left = x + length * way, left - length * ahead
        way, square = left + (left @ left) / square * way, left @ left
    return x * scale


def balanced_rates(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """The rate of every combination of groups: groups, words (its size) and rate.

    ``documents`` has ``size`` and ``groups``, an array with the names of the
    document's groups; ``targets`` has one row per group: name and target. A
    group without a target is free. Targets of columns that cover all documents
    must have the same total. Raises ``ValueError`` if no rates meet all targets.
    Groups without words, or with a target of zero, get rate 1 and 0.

    The driver holds one multiplier per target, and one Hessian entry per pair of
    groups that share documents; documents stay on the executors.
    """
    checkpoint_dir(documents.sparkSession)
    cells = documents.groupBy("groups").agg(F.sum("size").cast("double").alias("words")).checkpoint()
    members = cells.where("words > 0").select("groups", "words", F.explode("groups").alias("name")).join(targets, "name")
    none = members.where("target <= 0").select("groups").distinct().withColumn("left_out", F.lit(True))
    open_cells = (members.where("target > 0").join(none, "groups", "left_anti").groupBy("groups", "words")
                  .agg(F.sort_array(F.collect_set("name")).alias("names")).checkpoint())
    wanted = targets.where("target > 0").join(open_cells.select(F.explode("names").alias("name")).distinct(), "name").orderBy("name").toPandas()
    names, target = wanted["name"].tolist(), wanted["target"].to_numpy(float)
    multipliers = np.zeros(len(names))

    def rated() -> DataFrame:
        known = documents.sparkSession.createDataFrame(
            pd.DataFrame({"name": names, "number": np.arange(len(names)), "multiplier": multipliers}), "name string, number bigint, multiplier double")
        return (open_cells.withColumn("name", F.explode("names")).join(known, "name").groupBy("groups", "words")
                .agg(F.sort_array(F.collect_list("number")).alias("numbers"), F.exp(F.sum("multiplier")).alias("rate")))

    for _ in range(NEWTON_STEPS if names else 0):
        sums = (rated().select("numbers", (F.col("words") * F.col("rate")).alias("taken"), F.explode("numbers").alias("row"))
                .select("row", "taken", F.explode("numbers").alias("column")).groupBy("row", "column").agg(F.sum("taken").alias("taken")).toPandas())
        row, column, taken = sums["row"].to_numpy(), sums["column"].to_numpy(), sums["taken"].to_numpy()
        gradient = np.bincount(row[row == column], taken[row == column], len(names)) - target
        if np.abs(gradient).max() <= TOLERANCE * target.sum():
            break
        step = _solve(row, column, taken, -gradient)
        multipliers = multipliers + step * min(1.0, LONGEST_STEP / max(np.abs(step).max(), 1e-300))
    else:
        if names:
            raise ValueError("no rates meet all targets")
    found = cells.join(none, "groups", "left")
    if names:
        found = found.join(rated().select("groups", "rate"), "groups", "left")
    else:
        found = found.withColumn("rate", F.lit(None).cast("double"))
    return found.select("groups", "words", F.when(F.col("left_out"), 0.0).otherwise(F.coalesce("rate", F.lit(1.0))).alias("rate"))


def _settle(lengths: pd.DataFrame) -> pd.DataFrame:
    """Number of documents that get one copy more, for each length of one combination of groups."""
    lengths = lengths.sort_values("size", ascending=False, kind="stable")
    owed, extra = 0.0, []
    for size, count, rate in zip(lengths["size"].tolist(), lengths["documents"].tolist(), lengths["rate"].tolist(), strict=True):
        owed += (rate - np.floor(rate + 1e-9)) * size * count
        extra.append(int(min(max(round(owed / size), 0), count)) if size else 0)
        owed -= extra[-1] * size
    return lengths.assign(extra=np.array(extra, np.int64))


def copy_quotas(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Whole copies for each cell (groups, size, part): copies for all of its documents and how many get one more (extra)."""
    parts = documents.groupBy("groups", "size", "part").agg(F.count("*").alias("documents"))
    settled = (parts.groupBy("groups", "size").agg(F.sum("documents").alias("documents")).join(rates.select("groups", "rate"), "groups")
               .groupBy("groups").applyInPandas(_settle, "groups array<string>, size bigint, documents bigint, rate double, extra bigint"))
    so_far = F.sum("documents").over(Window.partitionBy("groups", "size").orderBy("part"))
    quota = lambda upto: F.floor(upto * F.col("extra") / F.col("all_documents"))
    return (parts.join(settled.withColumnRenamed("documents", "all_documents"), ["groups", "size"]).withColumn("so_far", so_far)
            .select("groups", "size", "part", F.floor(F.col("rate") + 1e-9).alias("copies"),
                    (quota(F.col("so_far")) - quota(F.col("so_far") - F.col("documents"))).alias("extra")))


def with_copies(documents: DataFrame, quotas: DataFrame) -> DataFrame:
    """``documents`` (doc_id, groups, size, part and more) with ``copies``, how often each is taken.

    Which documents of a cell get one copy more depends on a hash of their ids,
    so it is the same on every run, in any order and partitioning.
    """
    cell = ["groups", "size", "part"]
    turn = F.row_number().over(Window.partitionBy(*cell).orderBy(F.xxhash64(F.lit("turn"), "doc_id"), "doc_id"))
    return (documents.withColumn("turn", turn).join(quotas, cell)
            .withColumn("copies", F.col("copies") + (F.col("turn") <= F.col("extra")).cast("bigint")).drop("turn", "extra"))


def sized_documents(docs: DataFrame, balanced: tuple[str, ...] = ("source",), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every document, the balanced ones, its size in words, its groups and its part.

    A null text has no words. Null is a group of its own.
    """
    columns = tuple(dict.fromkeys([*keep, *balanced]))
    names = [F.coalesce(F.concat(F.lit(f"{column}="), F.col(column).cast("string")), F.lit(column)) for column in balanced]
    return (map_texts(docs, _word_counts, "size bigint", keep=columns).withColumn("groups", F.array(*names))
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: int = MOST_COPIES) -> tuple[DataFrame, DataFrame]:
    """Copies per cell of ``documents`` (as ``copy_quotas`` gives them), and source_size and target per source.

    ``documents`` come from ``sized_documents``, balanced by source.
    """
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, total_share, most_copies).withColumn(
        "name", F.coalesce(F.concat(F.lit("source="), "source"), F.lit("source"))).checkpoint()
    rates = balanced_rates(documents, targets.select("name", "target"))
    return copy_quotas(documents, rates.withColumn("rate", F.least("rate", F.lit(float(most_copies))))), targets


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    checkpoint_dir(spark)
    documents = sized_documents(read_table(spark, data_dir, "documents")).checkpoint()
    quotas, targets = mix_sources(documents)
    mixed = with_copies(documents, quotas).withColumn("name", F.col("groups")[0]).join(targets.drop("source"), "name")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_by_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents, each as often as the mix takes it, with their own columns."""
    checkpoint_dir(spark)
    plain = plainly_named(docs)
    quotas, _ = mix_sources(sized_documents(plain).checkpoint())
    mixed = with_copies(sized_documents(plain, keep=tuple(plain.columns)), quotas)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(plain.columns).toDF(*docs.columns)
