"""A manifest that proves which documents a dataset holds: Merkle trees with a witness for every document.

The documents of a group are the leaves of one tree, and the roots of all groups
are the leaves of the tree above. A document's witness lists what it is hashed
with on its way to the top, so anyone can check it against the top digest alone.

Leaves are appended in order, in blocks of equal size that Spark spreads over the
cluster. While a block grows, every finished subtree keeps the partial witnesses
of its leaves, and each sibling that finishes later extends them. Block roots are
appended to the next level in the same way, until one node is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.session import checkpoint_dir, ship_package

BLOCK_LEVELS = 12
NODE_SCHEMA = "tree string, position bigint, size bigint, digest string"
#: In a witness, a sibling's digest follows the side where it stands; a node without sibling is hashed alone.
BEFORE, AFTER, ALONE = "<", ">", "-"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The top digest that follows from a leaf and its witness."""
    def step(node: Column, entry: Column) -> Column:
        side, other = F.substring(entry, 1, 1), F.substring(entry, 2, 64)
        return F.sha2(F.concat(F.when(side == BEFORE, other).otherwise(""), node, F.when(side == AFTER, other).otherwise("")).cast("binary"), 256)
    return F.aggregate(witness, leaf, step)


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests of a witness, one after another."""
    return F.sha2(F.concat_ws("", F.transform(witness, lambda entry: F.substring(entry, 2, 64))).cast("binary"), 256)


def _hash(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


class OpenBlock:
    """A tree that grows by appended nodes and keeps a witness for each."""

    def __init__(self):
        self.witnesses: list[list[str]] = []
        self.open: list[tuple[int, str, int]] = []  # finished subtrees: level, root, first node

    def append(self, digest: str) -> None:
        self.open.append((0, digest, len(self.witnesses)))
        self.witnesses.append([])
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def _join(self) -> None:
        _, right, middle = self.open.pop()
        level, left, first = self.open.pop()
        for witness in self.witnesses[first:middle]:
            witness.append(AFTER + right)
        for witness in self.witnesses[middle:]:
            witness.append(BEFORE + left)
        self.open.append((level + 1, _hash(left, right), first))

    def _lift(self) -> None:
        level, root, first = self.open.pop()
        for witness in self.witnesses[first:]:
            witness.append(ALONE)
        self.open.append((level + 1, _hash(root), first))

    def close(self, levels: int) -> str:
        """The root of all nodes, at least ``levels`` above them."""
        while len(self.open) > 1:
            if self.open[-1][0] == self.open[-2][0]:
                self._join()
            else:
                self._lift()
        while self.open[0][0] < levels:
            self._lift()
        return self.open[0][1]


def _grow(digests: Iterable[str], size: int, levels: int) -> tuple[OpenBlock, str]:
    """Append all nodes of a block of a tree with ``size`` nodes; only a tree of several blocks has blocks of full height."""
    block = OpenBlock()
    for digest in digests:
        block.append(digest)
    return block, block.close(levels if size > 1 << levels else 0)


def number_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` and ``size`` within each ``tree``, by the columns ``order``.

    Rows are sorted over the whole cluster; a tree may span any number of tasks.
    """
    by = [F.col("tree"), *(F.col(f"`{c}`") for c in order)]
    placed = leaves.repartitionByRange(*by).sortWithinPartitions(*by).checkpoint().withColumn("slot", F.monotonically_increasing_id())
    placed = placed.withColumn("part", F.shiftright("slot", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("slot").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    runs = runs.select("tree", "part", "first", F.sum("rows").over(whole).alias("size"),
                       (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"))
    return (placed.join(runs, ["tree", "part"]).withColumn("position", F.col("before") + F.col("slot") - F.col("first"))
            .drop("slot", "part", "first", "before"))


def grow_trees(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Nodes at the foot of every layer of blocks, and one root per tree (tree, digest)."""
    def close(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        tree, position, size = nodes["tree"].iloc[0], int(nodes["position"].iloc[0]), int(nodes["size"].iloc[0])
        _, root = _grow(nodes["digest"], size, levels)
        return pd.DataFrame([(tree, position >> levels, (size - 1 >> levels) + 1, root)], columns=["tree", "position", "size", "digest"])

    layers, last_position = [leaves], (leaves.agg(F.max("size")).first()[0] or 1) - 1
    while True:
        nodes = layers[-1].select("tree", "position", "size", "digest")
        above = nodes.groupBy("tree", F.shiftright("position", levels)).applyInPandas(close, NODE_SCHEMA).checkpoint()
        last_position >>= levels
        if not last_position:
            return layers, above.select("tree", "digest")
        layers.append(above)


def attach_witnesses(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Add ``witness`` to the first layer. ``above`` holds the witness of each tree's root (tree, witness)."""
    def extend(own: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("position")
        block, _ = _grow(own["digest"], int(own["size"].iloc[0]), levels)
        rest = list(upper["witness"].iloc[0])
        return own.assign(witness=[w + rest for w in block.witnesses])

    above = above.select("tree", F.lit(0).cast("bigint").alias("position"), "witness")
    for nodes in reversed(layers):
        schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T.ArrayType(T.StringType()))])
        above = (nodes.groupBy("tree", F.shiftright("position", levels)).cogroup(above.groupBy("tree", "position"))
                 .applyInPandas(extend, schema))
    return above


def build_manifest(leaves: DataFrame, group: str, order: str, digest: str = "leaf", levels: int = BLOCK_LEVELS) -> DataFrame:
    """All columns of ``leaves`` plus subroot, root and witness.

    ``digest`` names the column with each row's digest. Leaves of one ``group``
    ascend by ``order``, then by digest; groups ascend bytewise. Null comes
    first in both. Repeated rows are leaves of their own, and an empty table
    gives an empty manifest. A witness goes from the leaf up: ``<`` or ``>``
    with the digest of the node before or after, or ``-`` where there is none.
    Columns named subroot, root or witness are replaced.
    """
    ship_package(leaves.sparkSession)
    checkpoint_dir(leaves.sparkSession)
    own = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    # A null group gets the lowest key; other keys keep their bytewise order behind a mark.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(f"`{order}`").alias("rank"), F.col(f"`{digest}`").alias("digest"),
                         F.struct(*(F.col(f"`{c}`") for c in own)).alias("row")).checkpoint()
    layers, subroots = grow_trees(number_leaves(rows, ["rank", "digest"]).drop("rank"), levels)
    groups = number_leaves(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest"), ["member"])
    top_layers, top = grow_trees(groups, levels)
    crown = attach_witnesses(top_layers, top.select("tree", F.array().cast("array<string>").alias("witness")), levels)
    crown = crown.join(top.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root", "witness")
    found = attach_witnesses(layers, crown.select("tree", "witness"), levels)
    return found.join(crown.drop("witness"), "tree").select("row.*", "subroot", "root", "witness")
