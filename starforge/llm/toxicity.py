"""Toxicity by severity grade: ordinal regression over how the words of a text begin."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.ordinal import SAMPLE_ROWS, OrdinalModel, fit_on_labels
from starforge.llm.stems import word_stems

BUCKETS = 1 << 18
#: Beginnings of these lengths stand for a word, so inflected and compound forms share weights in any language.
BEGINNINGS = (2, 3, 4, 5)
MIN_PROBABILITY = 0.3


@lru_cache(maxsize=1 << 17)
def _buckets(stem: str) -> tuple[int, ...]:
    return tuple(crc32(start.encode("utf-8")) % BUCKETS for start in {stem[:n] for n in BEGINNINGS})


def beginnings(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word beginnings (lower case) and, on a log scale, how many of 100 words have each."""
    stems, _ = word_stems(text.lower())
    counts: dict[int, int] = defaultdict(int)
    for stem, n in Counter(stems).items():
        for bucket in _buckets(stem):
            counts[bucket] += n
    rates = np.fromiter(counts.values(), np.float32, len(counts)) * np.float32(100 / max(len(stems), 1))
    return np.fromiter(counts, np.int32, len(counts)), np.log1p(rates)


def grade_toxicity(docs: DataFrame, model: OrdinalModel, toxic_from: int = 1,
                   min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """(doc_id, expected_severity, toxic_probability, toxic) for every row of ``docs``.

    ``toxic_probability`` is that of grade ``toxic_from`` or higher. NULL and empty
    texts hold no words and take the grades' base rates; repeated rows and rows
    without an id are graded like others; other columns are not read.
    """
    @F.pandas_udf("expected_severity double, toxic_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(*beginnings(t or ""), toxic_from) for t in texts],
                            columns=["expected_severity", "toxic_probability"], dtype="float64")

    return docs.select("doc_id", grade("text").alias("g")).select("doc_id", "g.*") \
        .withColumn("toxic", F.col("toxic_probability") >= min_probability)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Learn severity from ``labels`` (doc_id, grade from 0 for harmless upwards)."""
    return fit_on_labels(docs, labels, beginnings, BUCKETS, sample_rows)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    return grade_toxicity(docs, fit_toxicity(docs, labels))
