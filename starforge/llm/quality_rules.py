"""Rule statistics of texts, judged by fixed rules and by an isolation forest.

A forest isolates each document by random splits of its statistics. Documents
that few splits set apart are unusual; how unusual a document may be before it is
dropped is calibrated on rows labelled good or bad. One forest sees how far the
statistics lie outside their usual ranges, which short texts do not blur. The other
sees the statistics themselves, and so finds unusual combinations of usual values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.sampling import hashed_sample
from starforge.operators.sizing import materialize, materialize_table

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TREES = 100
TREE_ROWS = 256
SEED = 7
BINS = 2000
MIN_PRECISION = 0.99
#: Usual ranges: characters per word, symbols per word, and shares of lines or words.
TOLERATED = {"word_length": (3, 10), "symbols": (0, 0.1), "repeated_lines": (0, 0.3), "repeated_words": (0, 0.2),
             "capitals": (0, 0.1), "stutters": (0, 0.1)}
STATS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, " \
        "n_upper bigint, n_lines bigint, n_stutters bigint"


def _repeated_words(codes: np.ndarray) -> int:
    """How many words stand in a window of WINDOW words that occurs twice or more, the first time included."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return 0
    window = codes[:n]
    for k in range(1, WINDOW):
        # Numbering the distinct prefixes anew keeps every product below 2**63, so equal numbers mean equal windows.
        _, window = np.unique(window * (codes.max() + 1) + codes[k:k + n], return_inverse=True)
    repeated = np.bincount(window)[window] > 1
    if not repeated.any():
        return 0
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[:n] += repeated
    edges[WINDOW:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def text_stats(text: str | None) -> tuple[int, ...]:
    """The statistics of STATS for one text; NULL counts as empty."""
    text = text or ""
    words = text.encode("utf-8").split()
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(codes), sum(map(bytes.isupper, words)), len(lines),
            int(np.count_nonzero(codes[1:] == codes[:-1])))


def _stats(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in STATS.split(",")]
    return pd.DataFrame([text_stats(t) for t in texts], columns=names, dtype="int64")


def rule_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, the statistics, base_failed) for every row of ``docs``.

    ``base_failed`` marks texts of fewer than MIN_WORDS words and those with over
    MAX_REPEAT_PERCENT percent of their words in repeated windows.
    """
    return docs.select("doc_id", F.pandas_udf(_stats, STATS)("text").alias("s")).select("doc_id", "s.*").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _shares(stats: pd.DataFrame) -> np.ndarray:
    """The statistics as shares of the text's words or lines, in the order of TOLERATED; one row per document."""
    words, lines = np.maximum(stats["n_words"], 1), np.maximum(stats["n_lines"], 1)
    return np.column_stack([stats["word_chars"] / words, stats["n_symbols"] / words, stats["n_dup_lines"] / lines,
                            stats["n_repeat_words"] / words, stats["n_upper"] / words, stats["n_stutters"] / words]).astype(np.float64)


def _excess(stats: pd.DataFrame) -> np.ndarray:
    """How far each share lies outside its tolerated range."""
    low, high = np.array(list(TOLERATED.values()), np.float64).T
    shares = _shares(stats)
    return np.maximum(low - shares, 0) + np.maximum(shares - high, 0)


#: The column of each forest's scores, and what it sees of the statistics.
VIEWS = {"anomaly": _excess, "combination_anomaly": _shares}


def _usual_depth(rows: np.ndarray) -> np.ndarray:
    """Mean number of splits that set one of so many equal-looking rows apart."""
    rows = np.maximum(np.asarray(rows, np.float64), 1)
    return np.where(rows > 2, 2 * (np.log(np.maximum(rows - 1, 1)) + np.euler_gamma) - 2 * (rows - 1) / rows,
                    np.where(rows > 1, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees of random splits; node arrays have one row per tree, leaves point to themselves."""

    column: np.ndarray
    split: np.ndarray
    below: np.ndarray
    depth: np.ndarray
    levels: int
    usual: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = SEED):
        """Grow each tree on its own random rows, splitting random columns at random points."""
        rng = np.random.default_rng(seed)
        size, levels = min(tree_rows, len(rows)), max(1, int(np.ceil(np.log2(max(2, min(tree_rows, len(rows)))))))
        nodes = 2 ** (levels + 1) - 1
        column, split = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
        below, depth = np.tile(np.arange(nodes), (trees, 1)), np.zeros((trees, nodes))
        for t in range(trees):
            todo = [(0, 0, rows[rng.permutation(len(rows))[:size]])]
            while todo:
                node, level, own = todo.pop()
                varied = np.flatnonzero(np.ptp(own, axis=0) > 0) if len(own) > 1 else []
                if level == levels or not len(varied):
                    depth[t, node] = level + _usual_depth(len(own))
                    continue
                c = rng.choice(varied)
                at = rng.uniform(own[:, c].min(), own[:, c].max())
                left = own[:, c] <= at
                column[t, node], split[t, node], below[t, node] = c, at, 2 * node + 1
                todo += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
        return cls(column, split, below, depth, levels, float(_usual_depth(size)) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: near 1 for rows that few splits set apart, about 0.5 and less for usual ones."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for column, split, below, depth in zip(self.column, self.split, self.below, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.levels):
                node = below[node] + ((below[node] != node) & (rows[each, column[node]] > split[node]))
            total += depth[node]
        return 2.0 ** (-total / len(self.depth) / self.usual)


def _threshold(scored: DataFrame, score: str, labels: DataFrame, min_precision: float) -> float:
    """The least value of ``score`` from which at least ``min_precision`` of the labelled documents above are bad.

    Counts come from all labelled rows, in BINS steps of the score, so good and bad
    documents weigh as they occur. With no such score, nothing is anomalous.
    """
    graded = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    bins = scored.filter("not base_failed").join(graded, "doc_id").groupBy(F.floor(F.col(score) * BINS).alias("bin")) \
        .agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") > 0).alias("good")).toPandas() \
        .sort_values("bin", ascending=False)
    bad, good = bins["bad"].cumsum(), bins["good"].cumsum()
    right = bins["bin"][(bins["bad"] > 0) & (bad >= min_precision * (bad + good))]
    return float(right.min()) / BINS if len(right) else float("inf")


def judge(docs: DataFrame, labels: DataFrame, trees: int = TREES, tree_rows: int = TREE_ROWS,
          min_precision: float = MIN_PRECISION, seed: int = SEED) -> DataFrame:
    """(doc_id, the statistics, base_failed, anomaly, combination_anomaly, kept) for every row of ``docs``.

    Both forests learn from those of ``trees * tree_rows`` documents, drawn by a hash
    of their id, that pass the fixed rules; every document is scored. A document
    is kept when it passes the fixed rules and both anomalies lie below the thresholds
    that ``labels`` (doc_id, quality with 0 for bad) set. Without labels, or with
    fewer than two documents to learn from, the fixed rules decide alone. NULL and
    empty texts fail the fixed rules; repeated rows and rows without an id are
    judged like others.
    """
    stats, count, _ = materialize_table(rule_statistics(docs), "rule-statistics")
    sample = hashed_sample(stats, "doc_id", trees * tree_rows, count, seed).filter("not base_failed") \
        .drop("doc_id", "base_failed").toPandas()
    if len(sample) < 2:
        return stats.select("*", *[F.lit(0.0).alias(score) for score in VIEWS], (~F.col("base_failed")).alias("kept"))
    forests = {score: IsolationForest.fit(view(sample), trees, tree_rows, seed) for score, view in VIEWS.items()}
    names = list(sample.columns)

    @F.pandas_udf(", ".join(f"{score} double" for score in VIEWS))
    def scores(values: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({score: forests[score].score(view(values)) for score, view in VIEWS.items()})

    scored = materialize(stats.withColumn("scores", scores(F.struct(*names))).select(*stats.columns, "scores.*"))
    kept = ~F.col("base_failed")
    for score in VIEWS:
        kept &= F.col(score) < _threshold(scored, score, labels, min_precision)
    return scored.withColumn("kept", kept)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and the verdict on every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                *VIEWS)
