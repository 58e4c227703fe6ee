"""Quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import boosted_trees
from farelane.llm.documents import in_fold, keep_texts, labelled_sample, map_texts, read_table
from farelane.llm.text_statistics import basic_counts
from farelane.llm.textarrays import Block, SpanHasher, mix, per_text, text_blocks, words

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3
FOLDS = 5

#: Byte classes whose share of the text is a feature.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "shout": b"!?", "bar": b"|",
    "other": b"\"'()[]{}<>/\\@#$%^&*_+=~`-", "line": b"\n", "wide": bytes(range(128, 256)),
}
_IN_CLASS = np.zeros((len(BYTE_CLASSES), 256), bool)
for _row, _members in enumerate(BYTE_CLASSES.values()):
    _IN_CLASS[_row, list(_members)] = True


def block_features(block: Block) -> np.ndarray:
    """One row of statistics per text of a block; an empty text has zeros throughout."""
    n_bytes, counts = np.diff(block.offsets), basic_counts(block)
    n_words = counts["n_words"]
    starts, ends, text = words(block)
    distinct = np.unique(mix(SpanHasher(block.data, fold_case=True)(starts, ends) ^ (text.astype(np.uint64) << np.uint64(40))),
                         return_index=True)[1]
    length = (ends - starts).astype(float)
    squares = np.bincount(text, length ** 2, block.n_texts)
    some = np.maximum(n_words, 1)
    mean = np.bincount(text, length, block.n_texts) / some
    return np.stack([
        np.log1p(n_words), mean, np.sqrt(np.maximum(squares / some - mean ** 2, 0)),
        np.bincount(text[distinct], minlength=block.n_texts) / some,
        counts["n_repeat_words"] / some, counts["n_dup_lines"] / some, counts["n_symbols"] / some,
        *(per_text(block, members[block.data]) / np.maximum(n_bytes, 1) for members in _IN_CLASS),
    ], axis=1)


def text_features(texts: pa.Array) -> np.ndarray:
    """Statistics of each text of a column."""
    parts = [block_features(block) for block in text_blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, 7 + len(BYTE_CLASSES)))


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> boosted_trees.Trees:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    The sample is bounded, so its statistics fit on the driver. With no label
    at all every document scores one half.
    """
    sample = labelled_sample(labels.where(~in_fold(F.col("doc_id"), FOLDS, 0)), "quality", max_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = map_texts(labelled, lambda texts: {"features": pa.array(list(text_features(texts)), pa.list_(pa.float64()))},
                     "features array<double>", keep=("doc_id", "label")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    features = np.array(rows["features"].tolist(), float).reshape(-1, 7 + len(BYTE_CLASSES))
    order = np.lexsort([*features.T, rows["doc_id"].to_numpy()])
    return boosted_trees.fit(features[order], rows["label"].to_numpy(float)[order])


def score_documents(docs: DataFrame, trees: boosted_trees.Trees) -> DataFrame:
    """Quality score of every document (0 to 1) and whether it reaches the threshold.

    Null and empty texts are scored too, from statistics that are all zero.
    Only ``doc_id`` and ``text`` are read.
    """
    scored = map_texts(docs, lambda texts: {"score": boosted_trees.predict(trees, text_features(texts))}, "score double")
    return scored.select("doc_id", in_fold(F.col("doc_id"), FOLDS, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, fit_classifier(docs, read_table(spark, data_dir, "labels")))


def keep_by_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier accepts, with their own columns."""
    trees = fit_classifier(docs, read_table(spark, data_dir, "labels"))
    return keep_texts(docs, lambda texts: boosted_trees.predict(trees, text_features(texts)) >= THRESHOLD)
