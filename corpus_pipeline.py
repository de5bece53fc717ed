"""From raw documents to packed training sequences, in stages that each read the last one's result.

Quality rules drop junk, one document of each group of near duplicates stays, personal data is
replaced, sources are mixed to their target weights, and the result is packed into sequences of
token ids, ready for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import mixing, near_duplicates, packing, personal_data, quality
from quarry.llm.columns import read_documents
from quarry.llm.tokens import tokenizer_file
from quarry.sources.storage import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.reject_junk(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Shorter shingles would also drop edited versions that differ in much of their text.
    return near_duplicates.one_of_each(docs, size=5)


def personal_data_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.redact(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.training_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("personal data", personal_data_removal),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
