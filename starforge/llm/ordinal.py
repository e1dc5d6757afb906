"""Ordinal regression with a cumulative link over hashed text features.

One weight per feature is shared by all grades; ordered thresholds cut the
weighted sum into grades. P(grade > k) = sigmoid(score - threshold[k]).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starforge.llm.sampling import hashed_sample
from starforge.operators.sizing import materialize

Features = Callable[[str], tuple[np.ndarray, np.ndarray]]
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 256 * 1024 * 1024
STEPS = 200
RATE = 0.1
PENALTY = 1e-4
BLOCK_ROWS = 1_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    """Shared feature weights and ordered thresholds; ``grades`` lists the grades from lowest to highest."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: list[int]

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], grades: Iterable[int], size: int, steps: int = STEPS,
            rate: float = RATE, penalty: float = PENALTY) -> OrdinalModel:
        """Maximise the likelihood of the grades by gradient steps scaled per weight (Adam).

        Rows without features are left out. With no rows every document gets grade
        0; with one grade, that grade.
        """
        used = [(row, grade) for row, grade in zip(rows, grades) if len(row[0])]
        rows, grades = [row for row, _ in used], [grade for _, grade in used]
        grades = np.asarray(grades, np.int64)
        levels = np.unique(grades)
        if len(levels) < 2:
            return cls(np.zeros(size, np.float32), np.zeros(0), [int(g) for g in levels] or [0])
        rank = np.searchsorted(levels, grades)
        each = np.arange(len(rank))
        blocks = [cls._block(rows[i:i + BLOCK_ROWS]) for i in range(0, len(rows), BLOCK_ROWS)]
        del rows, used
        over = np.array([(rank > k).mean() for k in range(len(levels) - 1)])
        start = np.log((1 - over) / over)
        # The first threshold is free and the gaps between them are exponentials, so they stay in order.
        free = np.concatenate([np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
        mean, square = np.zeros_like(free), np.zeros_like(free)
        at = rank[:, None] == np.arange(len(levels) - 1)
        for step in range(1, steps + 1):
            gaps = np.exp(free[size + 1:])
            thresholds = free[size] + np.concatenate([[0.0], np.cumsum(gaps)])
            score = np.concatenate([np.add.reduceat(free[i] * v, starts) for i, v, starts, _ in blocks])
            tail = _sigmoid(score[:, None] - thresholds)
            edge = np.column_stack([np.ones(len(rank)), tail, np.zeros(len(rank))])
            own = np.maximum(edge[each, rank] - edge[each, rank + 1], 1e-12)
            slope = tail * (1 - tail)
            # Derivative of -log P(own grade) by each tail's argument: the tail above the grade lowers it, the one below raises it.
            by_tail = slope * (at.astype(float) - (rank[:, None] - 1 == np.arange(len(levels) - 1))) / own[:, None]
            by_score = by_tail.sum(axis=1)
            by_threshold = -by_tail.sum(axis=0)
            later = np.cumsum(by_threshold[::-1])[::-1]
            by_weight = np.zeros(size)
            for first, (i, v, _, lengths) in zip(range(0, len(rank), BLOCK_ROWS), blocks):
                by_weight += np.bincount(i, np.repeat(by_score[first:first + BLOCK_ROWS], lengths) * v, size)
            gradient = np.concatenate([by_weight, later[:1], later[1:] * gaps])
            gradient /= len(rank)
            gradient[:size] += penalty * free[:size]
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            free -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        thresholds = free[size] + np.concatenate([[0.0], np.cumsum(np.exp(free[size + 1:]))])
        return cls(free[:size].astype(np.float32), thresholds, [int(g) for g in levels])

    @staticmethod
    def _block(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
        """Feature numbers and values of some rows end to end, with where each row starts and its length."""
        lengths = np.array([len(i) for i, _ in rows])
        index, value = (np.concatenate([row[k] for row in rows]) for k in (0, 1))
        return index.astype(np.int32), value.astype(np.float32), np.cumsum(lengths) - lengths, lengths

    def tails(self, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        """P(grade above the k-th lowest) for each threshold."""
        return _sigmoid(float(np.dot(self.weights[index], value)) - self.thresholds)

    def predict(self, index: np.ndarray, value: np.ndarray, grade: int) -> tuple[float, float]:
        """(expected grade, probability of ``grade`` or higher)."""
        tails = np.concatenate([[1.0], self.tails(index, value), [0.0]])
        expected = float(np.dot(tails[:-1] - tails[1:], self.grades))
        return expected, float(tails[np.searchsorted(self.grades, grade)])


def fit_on_labels(docs: DataFrame, labels: DataFrame, features: Features, size: int,
                  sample_rows: int = SAMPLE_ROWS, seed: int = 11, sample_bytes: int = SAMPLE_BYTES) -> OrdinalModel:
    """Fit on at most ``sample_rows`` labelled documents with ``sample_bytes`` of features, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``grade``; a document labelled twice takes its
    lowest grade, and labels without a grade or a document are left out. Texts are
    turned into features where they lie; only the features come to the driver.
    """
    @F.pandas_udf("index binary, value binary")
    def extract(texts: pd.Series) -> pd.DataFrame:
        found = (features(t or "") for t in texts)
        return pd.DataFrame([(index.astype("<i4").tobytes(), value.astype("<f4").tobytes()) for index, value in found],
                            columns=["index", "value"])

    graded = labels.filter("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    drawn = hashed_sample(graded, "doc_id", sample_rows, graded.count(), seed)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id") \
        .select("doc_id", "grade", F.xxhash64(F.lit(seed), "doc_id").alias("draw"), extract("text").alias("f"))
    table = materialize(rows.select("doc_id", "grade", "draw", "f.*"))
    sizes = table.select("draw", (F.length("index") + F.length("value")).alias("bytes")).toPandas().groupby("draw")["bytes"].sum()
    fitting = sizes.index[sizes.cumsum() <= sample_bytes]
    rows = table.filter(F.col("draw") <= (int(fitting[-1]) if len(fitting) else -2 ** 63)).toPandas().sort_values("doc_id", kind="stable")
    arrays = [(np.frombuffer(i, "<i4"), np.frombuffer(v, "<f4")) for i, v in zip(rows["index"], rows["value"])]
    return OrdinalModel.fit(arrays, rows["grade"], size)
