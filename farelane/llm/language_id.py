"""Language identification with string kernels.

A text is the set of its byte n-grams of one to three bytes, hashed into a fixed
number of buckets; only presence counts. Two texts are alike by the buckets they
share, relative to the size of both sets. The kernel is approximated through a
few landmark texts, and kernel ridge regression learns one score per language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.documents import in_fold, labelled_sample, map_texts, read_table
from farelane.llm.textarrays import text_blocks

BUCKET_BITS = 13
LONGEST = 3
TEXTS_AT_ONCE = 256
MAX_TRAINING_ROWS = 4_000
LANDMARKS = 200
RIDGE = 1e-3
FOLDS, HELD_OUT_FOLD = 4, 2
UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32


class LanguageModel(NamedTuple):
    """Landmark sets (one column each), and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: pa.Array):
    """Yield presence matrices (text by bucket) for runs of at most ``TEXTS_AT_ONCE`` texts."""
    for block in text_blocks(texts):
        data = np.concatenate([_FOLDED[block.data], np.zeros(LONGEST, np.uint32)])
        for first in range(0, block.n_texts, TEXTS_AT_ONCE):
            bounds = block.offsets[first: first + TEXTS_AT_ONCE + 1]
            begin, end = bounds[0], bounds[-1]
            found = np.zeros((len(bounds) - 1, 1 << BUCKET_BITS), np.float32)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(begin, end)
            codes = np.zeros(end - begin, np.uint32)
            for size in range(1, LONGEST + 1):
                codes = codes << np.uint32(8) | data[begin + size - 1: end + size - 1]
                salted = (codes + np.uint32(size << 24)) * np.uint32(2654435761)
                whole = room >= size
                found[text[whole], salted[whole] >> np.uint32(32 - BUCKET_BITS)] = 1
            yield found


def similarity(sets: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared buckets over the geometric mean of both set sizes; an empty set is like nothing."""
    sizes = np.sqrt(np.maximum(sets.sum(1, keepdims=True) * landmarks.sum(0, keepdims=True), 1))
    return (sets @ landmarks) / sizes


def fit_sets(sets: np.ndarray, languages: np.ndarray, n_landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """One-versus-rest kernel ridge regression on the Nyström features of the landmarks."""
    names = sorted(set(languages.tolist()))
    landmarks = sets[:: max(len(sets) // n_landmarks, 1)][:n_landmarks].T.copy()
    values, vectors = np.linalg.eigh(similarity(landmarks.T, landmarks).astype(float))
    useful = values > 1e-6
    project = vectors[:, useful] / np.sqrt(values[useful])
    features = similarity(sets, landmarks) @ project
    targets = (languages[:, None] == np.array(names)[None, :]).astype(float)
    solved = np.linalg.solve(features.T @ features + ridge * len(sets) * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(names, landmarks, (project @ solved).astype(np.float32))


def fit_languages(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Fit on at most ``max_rows`` documents of known language outside the held-out fold."""
    known = docs.select("doc_id", "lang").where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD))
    sample = docs.select("doc_id", "text").join(F.broadcast(labelled_sample(known, "lang", max_rows)), "doc_id")

    def packed(texts: pa.Array) -> dict[str, pa.Array]:
        return {"sets": pa.array([row.tobytes() for part in presence(texts) for row in np.packbits(part > 0, axis=1)], pa.binary())}

    rows = map_texts(sample, packed, "sets binary", keep=("doc_id", "label")).toPandas().sort_values(["doc_id", "sets"])
    if rows.empty:
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros((1, 1), np.float32))
    sets = np.unpackbits(np.frombuffer(b"".join(rows["sets"]), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    return fit_sets(sets, rows["label"].to_numpy(str))


def predict_texts(texts: pa.Array, model: LanguageModel) -> dict[str, pa.Array | np.ndarray]:
    """Language and score of each text; ``und`` with score 0 where a text is null or has no letter."""
    scores = [similarity(sets, model.landmarks) @ model.weights for sets in presence(texts)]
    scores = np.concatenate(scores) if scores else np.zeros((0, len(model.languages)))
    letters = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
    names = np.where(letters, np.array(model.languages, object)[scores.argmax(1)], UNKNOWN)
    return {"lang_pred": pa.array(names, pa.string()), "score": np.where(letters, np.clip(scores.max(1), 0, 1), 0).astype(float)}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document by its whole text, with a score from 0 to 1.

    Only ``doc_id`` and ``text`` are read. Ties go to the language that comes
    first in the alphabet.
    """
    found = map_texts(docs, lambda texts: predict_texts(texts, model), "lang_pred string, score double")
    return found.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(docs))
