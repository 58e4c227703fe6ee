"""Merkle manifests against trees built level by level; all rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from farelane.llm import merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_roots_and_witnesses(spark, levels):
    sizes = {None: 1, "": 2, "a": 3, "b": 11, "é": 17, "z": 5}
    rows = [(i if i else None, g, f"text {i}", "clash") for g, size in sizes.items() for i in range(size)] + [(4, "z", "text 4", "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string").withColumn("meta.url", F.lit("u"))
    leaves = docs.withColumn("leaf", merkle_manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    found = merkle_manifest.build_manifest(leaves.repartition(5), "lang", "doc_id", levels=levels)
    assert found.columns == [*leaves.columns, "subroot", "root", "witness"]
    found = found.withColumn("folded", merkle_manifest.folded(F.col("leaf"), F.col("witness"))).withColumn(
        "other", merkle_manifest.folded(merkle_manifest.leaf_digest(F.lit("another text")), F.col("witness"))).collect()
    assert len(found) == len(rows)
    leaf = lambda doc_id, text: digest("-" if doc_id is None else f"{len(str(doc_id))}:{doc_id}", f"{len(text)}:{text}")
    subroots = []
    for group in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0))
        subroots.append(plain_root([leaf(r[0], r[2]) for r in own]))
        assert {r.subroot for r in found if r.lang == group} == {subroots[-1]}
    root = plain_root(subroots)
    assert all(r.root == r.folded == root != r.other for r in found)


def test_leaf_counts_bytes_and_marks_nulls(spark):
    row = spark.range(1).select(merkle_manifest.leaf_digest(F.lit("é"), F.lit(None), F.lit("")).alias("d")).first()
    assert row.d == digest("2:é", "-", "0:")


def test_empty_table_and_lone_leaf(spark):
    leaves = spark.createDataFrame([("a", 1, digest("x"))], "lang string, doc_id long, leaf string")
    assert merkle_manifest.build_manifest(leaves.limit(0), "lang", "doc_id").count() == 0
    row = merkle_manifest.build_manifest(leaves, "lang", "doc_id").first()
    assert row.root == row.subroot == row.leaf and row.witness == []
