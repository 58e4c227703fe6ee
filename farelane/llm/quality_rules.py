"""Quality rules: plain limits on a text, then how much it reads like trusted text.

Every text is cut into byte trigrams, which are hashed into a fixed number of
buckets. Two multinomials are counted over the buckets: one over all documents,
one over trusted documents. A document's score is the mean log ratio of the two
over its trigrams, so it does not depend on length. One fixed threshold decides
every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.documents import keep_texts, labelled_sample, map_texts, read_table
from farelane.llm.text_statistics import basic_counts
from farelane.llm.textarrays import Block, per_text, text_blocks
from farelane.session import ship_package

BUCKET_BITS = 14
PRIOR_TRIGRAMS = 100_000
MIN_SCORE = -0.25
MIN_WORDS = 10
#: A few million words say enough about trusted text; their ids take about a megabyte.
MAX_TRUSTED_ROWS = 100_000
MAX_REPEAT_PERCENT = 20


def trigram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram that starts at each byte, and whether it lies within one text."""
    data = np.concatenate([block.data, np.zeros(2, np.uint8)]).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    whole = np.ones(len(block.data) + 2, bool)
    whole[block.offsets[1:] - 1] = whole[block.offsets[1:] - 2] = False
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), whole[: len(block.data)]


def count_trigrams(docs: DataFrame, trusted_ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Trigram counts over all documents and over the trusted ones, in one pass.

    ``trusted_ids`` holds each doc_id once. Tasks send one row per bucket, so
    what reaches the driver has a fixed size.
    """
    ship_package(docs.sparkSession)
    marked = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        trusted_ids.withColumn("trusted", F.lit(True)), "doc_id", "left").select("text", "trusted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            trusted = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(0)):
                buckets, whole = trigram_buckets(block)
                total[0] += np.bincount(buckets[whole], minlength=total.shape[1])
                whole &= np.repeat(trusted[block.first: block.first + block.n_texts], np.diff(block.offsets))
                total[1] += np.bincount(buckets[whole], minlength=total.shape[1])
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])],
                                         names=["bucket", "corpus", "trusted"])

    rows = (marked.mapInArrow(count, "bucket bigint, corpus bigint, trusted bigint")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    counts[:, rows["bucket"]] = rows[["corpus", "trusted"]].to_numpy().T
    return counts[0], counts[1]


def log_ratios(corpus: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Log of trusted over corpus probability per bucket.

    ``PRIOR_TRIGRAMS`` trigrams spread like the corpus are added to the trusted
    ones. So little trusted text says little, and none gives 0 everywhere.
    """
    share = (corpus + 1.0) / (corpus + 1.0).sum()
    trusted = trusted + PRIOR_TRIGRAMS * share
    return np.log(trusted / trusted.sum()) - np.log(share)


def judge_texts(texts: pa.Array, ratios: np.ndarray, min_score: float = MIN_SCORE) -> dict[str, np.ndarray]:
    """Counts, score and verdict of each text; a text without trigrams scores 0."""
    parts = []
    for block in text_blocks(texts):
        counts = basic_counts(block)
        buckets, whole = trigram_buckets(block)
        total = per_text(block, np.where(whole, ratios[buckets], 0.0))
        counts["score"] = total / np.maximum(per_text(block, whole), 1)
        parts.append(counts)
    out = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {
        k: np.zeros(0, float if k == "score" else np.int64)
        for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")}
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
    out["kept"] = ~out["base_failed"] & (out["score"] >= min_score)
    return out


def fit_ratios(docs: DataFrame, labels: DataFrame, max_trusted_rows: int | None = MAX_TRUSTED_ROWS) -> np.ndarray:
    """Count all ``docs`` against documents whose label calls them good.

    Their ids are sent to every task, so that no text is shuffled; there are at
    most ``max_trusted_rows`` of them, the same ones on every run. With None all
    trusted documents count, and Spark may have to shuffle the texts to find them.
    """
    trusted = labels.where("quality = 1")
    if max_trusted_rows is None:
        return log_ratios(*count_trigrams(docs, trusted.select("doc_id").distinct()))
    return log_ratios(*count_trigrams(docs, F.broadcast(labelled_sample(trusted, "quality", max_trusted_rows).select("doc_id"))))


def judge_documents(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document: its counts, score and verdict.

    A null or empty text has no words and fails the plain limits. Repeated rows
    are judged alike. Only ``doc_id`` and ``text`` are read from ``docs``.
    """
    return map_texts(docs, lambda texts: judge_texts(texts, ratios, min_score),
                     "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                     "score double, base_failed boolean, kept boolean")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, fit_ratios(docs, read_table(spark, data_dir, "labels")))


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    ratios = fit_ratios(docs, read_table(spark, data_dir, "labels"))
    return keep_texts(docs, lambda texts: judge_texts(texts, ratios)["kept"])
