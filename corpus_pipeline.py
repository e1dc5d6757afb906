"""From raw documents to training sequences: grade, remove near copies, redact secrets, mix sources, pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it
to the shared folder and the next stage reads it from there, so a lost executor
costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm import packing, quality_grade, secret_scan, simhash, source_mixing
from starforge.llm.tokens import tokenizer_definition
from starforge.operators.sizing import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose text the quality classifier accepts."""
    ratings = quality_grade.quality_ratings(spark.read.parquet(f"{data_dir}/labels.parquet"))
    model = quality_grade.fit_quality(docs, ratings)
    return docs.filter(quality_grade.accepted(F.col("text"), model))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.keep_one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with credentials in their texts replaced by what kind they were."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated or left out so that large sources weigh less, in shuffled order."""
    return source_mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, placed in sequences of 2,048."""
    return packing.pack(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_copies),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the packed sequences' pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
