"""Turns raw documents into token ids for training, one stage after another.

Each stage reads what its predecessor wrote, so a lost executor costs at most
one stage's tasks. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.llm.documents import read_table
from farelane.llm.near_duplicates import keep_one_of_each_group
from farelane.llm.piece_codec import encode_stage
from farelane.llm.quality_classifier import keep_by_classifier
from farelane.llm.quality_rules import keep_by_rules
from farelane.llm.source_mixing import repeat_by_mix
from farelane.session import work_dir
from farelane.sources.files import remove_folder

STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", repeat_by_mix),
    ("piece encoding", encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written as Parquet and read again.

    A stage's result is deleted once the next one is written; the last stays.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
