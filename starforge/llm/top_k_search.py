"""Exact top-k search by inner product, with a ball tree per shard of the vectors.

A ball holds all vectors of a node; the inner product of a query with any of them
is at most that with the centre plus the query's length times the radius. Nodes
that can't beat the kth best score so far are skipped, the more promising child is
visited first, and the kth score found in a query's first shard is passed on to
all other shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starforge.operators.sizing import materialize_table

SHARD_ROWS = 16_384
BLOCK_ROWS = 8_192
LEAF_ROWS = 64
TOP = 5
QUERY_STEP = 50
_NO_ID = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min
_EXACT = 2.0 ** 53
_HITS = "query_id bigint, vec_id bigint, score bigint"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


class BallTree:
    """Vectors split in halves along their widest direction down to small leaves."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.argsort(ids, kind="stable")
        self.points = vectors.astype(np.float64)
        self.nodes: list[tuple] = []
        self._grow(np.arange(len(ids)), ids, leaf_rows)
        self.vectors, self.ids = vectors, ids

    def _grow(self, rows: np.ndarray, ids: np.ndarray, leaf_rows: int) -> int:
        own = self.points[rows]
        centre = own.mean(axis=0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
        number = len(self.nodes)
        self.nodes.append(())
        children = None
        if len(rows) > leaf_rows and radius > 0:
            far = own[((own - centre) ** 2).sum(axis=1).argmax()] - centre
            halves = np.argsort(own @ far, kind="stable")
            middle = len(rows) // 2
            children = (self._grow(rows[halves[:middle]], ids, leaf_rows),
                        self._grow(rows[halves[middle:]], ids, leaf_rows))
        self.nodes[number] = centre, radius, int(ids[rows].min()), rows, children
        return number


class _Search:
    """The k best scores of a block of queries while it walks through a tree."""

    def __init__(self, tree: BallTree, queries: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int):
        self.tree, self.queries, self.ids, self.k = tree, queries, ids, k
        self.points = queries.astype(np.float64)
        self.length = np.sqrt((self.points ** 2).sum(axis=1))
        reach = np.abs(self.points).max(initial=0) * np.abs(tree.points).max(initial=0) * max(1, queries.shape[1])
        self.exact_in_floats = reach < _EXACT
        self.scores = np.repeat(floor[:, None], k, axis=1)
        self.found = np.full((len(ids), k), _NO_ID)

    def bound(self, node: int, rows: np.ndarray) -> np.ndarray:
        """The greatest whole score that a vector of the node can have, with room for rounding."""
        centre, radius, *_ = self.tree.nodes[node]
        most = self.points[rows] @ centre + self.length[rows] * radius
        return np.floor(most + 1e-6 + 1e-12 * self.length[rows] * (np.sqrt(centre @ centre) + radius))

    def open(self, node: int, rows: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The queries whose kth best the node may still beat, by score or by a smaller id."""
        kth, least_id = self.scores[rows, -1], self.tree.nodes[node][2]
        return rows[(bound > kth) | ((bound == kth) & (least_id < self.found[rows, -1]))]

    def visit(self, node: int, rows: np.ndarray) -> None:
        children = self.tree.nodes[node][4]
        if not len(rows):
            return
        if children is None:
            self._compare(self.tree.nodes[node][3], rows)
            return
        left, right = (self.bound(child, rows) for child in children)
        for (near, far), mask in ((children, left >= right), (children[::-1], left < right)):
            bounds = (left[mask], right[mask]) if near == children[0] else (right[mask], left[mask])
            self.visit(near, self.open(near, rows[mask], bounds[0]))
            self.visit(far, self.open(far, rows[mask], bounds[1]))

    def _compare(self, members: np.ndarray, rows: np.ndarray) -> None:
        if self.exact_in_floats:
            scores = (self.points[rows] @ self.tree.points[members].T).astype(np.int64)
        else:
            scores = self.queries[rows] @ self.tree.vectors[members].T
        ids = self.tree.ids[members]
        scores[self.ids[rows][:, None] == ids] = _NO_SCORE
        better = scores.max(axis=1) >= self.scores[rows, -1]
        rows, scores = rows[better], scores[better]
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        ids[scores == _NO_SCORE] = _NO_ID
        best = np.lexsort((ids, ~scores), axis=1)[:, :self.k]  # ~ turns the order round without overflow
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)


def search_shard(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best vectors of one shard that reach the query's ``floor`` score."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = max(map(len, [*queries["vector"], *vectors["vector"]]))
    tree = BallTree(_matrix(vectors["vector"], width), vectors["vec_id"].to_numpy(np.int64))
    ids = queries["query_id"].to_numpy(np.int64)
    search = _Search(tree, _matrix(queries["vector"], width), ids, queries["floor"].to_numpy(np.int64), k)
    search.visit(0, np.arange(len(ids)))
    hit = search.found != _NO_ID
    return pd.DataFrame({"query_id": np.repeat(ids, k)[hit.ravel()], "vec_id": search.found[hit],
                         "score": search.scores[hit]})


def _best(hits: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).filter(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = TOP, shard_rows: int = SHARD_ROWS,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors of greatest inner product, ties to the smaller id.

    ``queries`` (query_id, vector) and ``vectors`` (vec_id, vector) hold whole
    numbers; a shorter vector counts as ending in zeros. Vectors are dealt over
    shards and queries over blocks by a hash of their ids, and a task holds one of
    each, whatever their number. A vector isn't its own neighbour. Rows without an
    id or vector take no part; a query without other vectors has no result. A query
    repeated under one id is asked once, with its least vector; each row of repeated
    ``vectors`` is a neighbour of its own.
    """
    def part(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    vectors, count, _ = materialize_table(
        vectors.select("vec_id", "vector").filter("vec_id is not null and vector is not null"), "vectors")
    queries, asked, _ = materialize_table(
        queries.filter("query_id is not null and vector is not null").groupBy("query_id")
        .agg(F.min("vector").alias("vector")), "queries")
    shards, blocks = max(1, -(-count // shard_rows)), max(1, -(-asked // block_rows))
    vectors = vectors.withColumn("shard", part("vec_id", shards)) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
    queries = queries.withColumn("block", part("query_id", blocks)).withColumn("home", part("query_id", shards))

    def search(asking: DataFrame) -> DataFrame:
        return asking.select("query_id", "vector", "floor", "shard", "block").groupBy("shard", "block") \
            .cogroup(vectors).applyInPandas(lambda q, v: search_shard(q, v, k), _HITS)

    first = materialize_table(search(queries.withColumn("floor", F.lit(_NO_SCORE)).withColumn("shard", F.col("home"))),
                              "first-hits")[0]
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    kth = _best(first, k).filter(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    others = queries.join(kth, "query_id", "left").fillna(_NO_SCORE, "floor") \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard <> home")
    return _best(first.unionByName(search(others)), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings, by whole-number inner product, of every 50th one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(F.col("embedding").isNotNull() & finite) \
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STEP == 0).withColumnRenamed("vec_id", "query_id")
    return top_k(queries, vectors)
