"""Text quality by grade: ordinal regression over how a text's words look and repeat."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.ordinal import SAMPLE_ROWS, OrdinalModel, fit_on_labels
from starforge.llm.stems import word_stems

BUCKETS = 1 << 16
MIN_PROBABILITY = 0.5
ACCEPTED_GRADE = 1
SCALE = 8.0
LOWER, UPPER, DIGITS = (re.compile(p) for p in (r"[^\W\d_A-Z]+", r"[A-Z]+", r"\d+"))


@lru_cache(maxsize=1 << 17)
def _bucket(kind: str, token: str) -> int:
    return crc32(f"{kind} {token}".encode("utf-8")) % BUCKETS


def looks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word shapes, word stems and signs of repetition, weighted by their share of a text's words.

    A shape writes each run of small letters, capitals or digits as one sign.
    """
    words = text.split()
    if not words:
        return np.array([_bucket("sign", "empty")], np.int32), np.array([SCALE], np.float32)
    shapes = DIGITS.sub("0", UPPER.sub("A", LOWER.sub("a", text))).split()
    counts = {_bucket("shape", shape): n for shape, n in Counter(shapes).items()}
    stems, unspaced = word_stems(text)
    for stem, n in Counter(stems).items():
        bucket = _bucket("stem", stem)
        counts[bucket] = counts.get(bucket, 0) + n
    counts[_bucket("sign", "same as the word before")] = sum(map(eq, words, words[1:]))
    counts[_bucket("sign", "seen before")] = len(words) - len(set(words))
    index = np.fromiter(counts, np.int32, len(counts))
    return index, np.fromiter(counts.values(), np.float32, len(counts)) * np.float32(SCALE / (len(words) + unspaced))


def _grader(model: OrdinalModel, accepted: int):
    @F.pandas_udf("expected_grade double, accept_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(*looks(t or ""), accepted) for t in texts],
                            columns=["expected_grade", "accept_probability"], dtype="float64")
    return grade


def accepted(text: Column, model: OrdinalModel, accepted_grade: int = ACCEPTED_GRADE,
             min_probability: float = MIN_PROBABILITY) -> Column:
    """Whether a text probably has ``accepted_grade`` or a higher one."""
    return _grader(model, accepted_grade)(text)["accept_probability"] >= min_probability


def grade_quality(docs: DataFrame, model: OrdinalModel, accepted_grade: int = ACCEPTED_GRADE,
                  min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """(doc_id, expected_grade, accept_probability, kept) for every row of ``docs``.

    NULL and white-space texts are graded as empty; repeated rows and rows without
    an id are graded like others; other columns are not read.
    """
    return docs.select("doc_id", _grader(model, accepted_grade)("text").alias("g")).select("doc_id", "g.*") \
        .withColumn("kept", F.col("accept_probability") >= min_probability)


def quality_ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from the two label columns: 0 bad text, 1 good but toxic, 2 good and harmless."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") > 0, 1)
                         .when(F.col("quality") > 0, 2).alias("grade"))


def fit_quality(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Learn quality from ``ratings`` (doc_id, grade, higher is better)."""
    return fit_on_labels(docs, ratings, looks, BUCKETS, sample_rows)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is kept, learnt from the rated ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ratings = quality_ratings(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return grade_quality(docs, fit_quality(docs, ratings))
