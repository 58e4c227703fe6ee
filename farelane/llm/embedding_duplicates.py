"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one and turned onto the directions in which they
vary most. Cells of a grid over the leading directions put the vectors of each
label in order. The ordered sequence is halved and halved again: starting with
long intervals, pairs of intervals are split into pairs of shorter ones, and a
pair is skipped once the boxes around both are farther apart than two similar
vectors can be. Only the vectors of short intervals that are left are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.components import connected_components
from farelane.llm.documents import read_table
from farelane.session import checkpoint_dir

MIN_COSINE = 0.93
LEADING = 4
#: A place in the sequence is a partition number above bit 33 and a row number below. An interval is what
#: shares the bits above one of these, from groups of partitions down to 512 rows.
INTERVAL_BITS = (45, 41, 37, 33, 17, 13, 9)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), width)


def _unit_vectors(rows: DataFrame, width: int) -> DataFrame:
    """Usable vectors: vec_id, label and vector (the bytes of ``width`` doubles, scaled to length one)."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            # Scaling by the largest component first keeps squares of extreme values finite and above zero.
            largest = np.abs(vectors).max(1)
            usable = np.isfinite(largest) & (largest > 0)
            units = vectors[usable] / largest[usable, None]
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.filter(pa.array(usable)).columns[:2], pa.array([u.tobytes() for u in units], pa.binary())],
                names=["vec_id", "label", "vector"])

    sent = rows.where("vec_id is not null and label is not null").where(F.size("embedding") == width).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    return sent.mapInArrow(scale, "vec_id bigint, label bigint, vector binary")


def _directions(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading principal directions; every task sends one matrix of fixed size."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            units = _matrix(batch.column(0), width)
            total += np.vstack([units.T @ units, units.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = (vectors.select("vector").mapInArrow(moments, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
             .orderBy("cell").toPandas()["value"].to_numpy())
    if not len(cells):
        return np.eye(width)[:, :LEADING]
    total = cells.reshape(width + 1, width)
    n = max(np.trace(total[:-1]), 1.0)
    values, directions = np.linalg.eigh(total[:-1] / n - np.outer(total[-1], total[-1]) / n ** 2)
    return directions[:, ::-1][:, :LEADING]


def _in_order(vectors: DataFrame, directions: np.ndarray, reach: float) -> DataFrame:
    """Add ``at_0``... (position on the leading directions) and ``place`` in the order of label and grid cells."""
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _matrix(batch.column("vector"), len(directions)) @ directions
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, at.T.copy())], names=[*batch.schema.names, *positions])

    positions = [f"at_{k}" for k in range(directions.shape[1])]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    turned = vectors.mapInArrow(turn, f"{fields}, " + ", ".join(f"{p} double" for p in positions))
    order = ["label", *(F.floor(F.col(p) / reach) for p in positions), "first_id"]
    return turned.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())


def _near_intervals(ordered: DataFrame, reach: float, n_positions: int) -> DataFrame:
    """Pairs of short intervals of one label (left <= right) whose boxes lie within ``reach``."""
    def interval(bits: int) -> Column:
        return F.shiftright("place", bits)

    last = ordered.agg(F.max("place")).first()[0] or 0
    used = [bits for bits in INTERVAL_BITS[:-1] if last >> bits] + [INTERVAL_BITS[-1]]
    pairs = None
    for above, bits in zip([None, *used], used, strict=False):
        boxes = ordered.groupBy("label", (interval(above) if above else F.lit(0)).alias("within"), interval(bits).alias("part")).agg(
            *(f(f"at_{k}").alias(f"{name}_{k}") for k in range(n_positions) for name, f in (("low", F.min), ("high", F.max))))
        left, right = (boxes.select("label", *(F.col(c).alias(f"{side}_{c}") for c in boxes.columns[1:])) for side in ("left", "right"))
        if pairs is None:
            joined = left.join(right, "label")
        else:
            joined = (pairs.withColumnsRenamed({"left_part": "left_within", "right_part": "right_within"})
                      .join(left, ["label", "left_within"]).join(right, ["label", "right_within"]))
        gaps = [F.greatest(F.col(f"left_low_{k}") - F.col(f"right_high_{k}"), F.col(f"right_low_{k}") - F.col(f"left_high_{k}"), F.lit(0.0))
                for k in range(n_positions)]
        pairs = (joined.where("left_part <= right_part").where(sum(g * g for g in gaps) <= reach * reach * (1 + 1e-9))
                 .select("label", "left_part", "right_part"))
    return pairs


def _compare(table: pa.Table, width: int, min_cosine: float) -> pa.Table:
    """Links between two intervals: for each vector how many it has, and the lowest id it reaches over them."""
    ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
    right = table["is_right"].to_numpy()
    vectors = _matrix(table["vector"], width)
    a, b = (np.flatnonzero(~right), np.flatnonzero(right)) if right.any() else (np.arange(len(ids)), np.arange(len(ids)))
    near = vectors[a] @ vectors[b].T >= min_cosine
    if not right.any():
        np.fill_diagonal(near, False)
    links, lowest, most = np.zeros(len(ids), np.int64), ids.copy(), np.iinfo(np.int64).max
    links[a] = near @ copies[b]
    links[b] = near.T @ copies[a]
    while near.any():
        before = lowest.copy()
        lowest[b] = np.minimum(lowest[b], np.where(near, lowest[a][:, None], most).min(0))
        lowest[a] = np.minimum(lowest[a], np.where(near, lowest[b][None], most).min(1))
        if (before == lowest).all():
            break
    some = links > 0
    return pa.table({"first_id": ids[some], "links": links[some], "lowest": lowest[some]})


def find_similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors are linked if they have the same label and a cosine of at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable over links, and the vector
    that has it is kept. Equal vectors are compared once. A null label or id,
    and a vector that is null, empty, zero, of another length than most or
    holds a null or non-finite component, links with nothing. Only vec_id,
    label and embedding are read.
    """
    checkpoint_dir(vectors.sparkSession)
    common = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 1
    units = _unit_vectors(vectors, width).checkpoint()
    distinct = units.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    reach = float(np.sqrt(max(2 - 2 * min_cosine, 1e-12)))
    directions = _directions(units, width)
    ordered = _in_order(distinct, directions, reach).checkpoint()

    pairs = _near_intervals(ordered, reach, directions.shape[1]).checkpoint()
    short = ordered.select("label", "first_id", "copies", "vector", F.shiftright("place", INTERVAL_BITS[-1]).alias("part"))
    sides = [pairs.where(condition).join(short.withColumnRenamed("part", f"{side}_part"), ["label", f"{side}_part"])
             .select("label", "left_part", "right_part", "first_id", "copies", "vector", F.lit(side == "right").alias("is_right"))
             for side, condition in (("left", "true"), ("right", "left_part != right_part"))]
    links = (sides[0].union(sides[1]).groupBy("label", "left_part", "right_part")
             .applyInArrow(lambda table: _compare(table, width, min_cosine), "first_id bigint, links bigint, lowest bigint").checkpoint())

    groups = connected_components(links, "first_id", "lowest").withColumnRenamed("node", "first_id")
    counted = links.groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = ordered.select("label", "vector", "first_id", "copies").join(counted, "first_id", "left").join(groups, "first_id", "left")
    known = units.join(classes, ["label", "vector"]).groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component", "first_id")).alias("component"))
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").cast("bigint").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))
