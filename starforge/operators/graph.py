"""Connected components of links that live in tables, in a number of rounds that
grows with the logarithm of the longest chain.

Every round rewires the links towards the least node they can see (first each
node's greater neighbours, then its smaller ones), so a chain halves instead of
shrinking by one. All steps are aggregates and equality joins; the links are
written to the shared folder after each round, and the rounds end when a round
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, functions as F

from starforge.operators.sizing import materialize
from starforge.session import new_run_folder


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links stored and read back, with a digest of their set taken while writing."""
    path = new_run_folder(links.sparkSession, "components")
    seen = Observation(f"links_{uuid.uuid4().hex[:8]}")
    links.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("digest")) \
        .write.parquet(path)
    return links.sparkSession.read.parquet(path), (seen.get["n"], seen.get["digest"])


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every linked node that is not the least of its component.

    ``root`` is the least node reachable over any number of links. Links with a
    NULL end and links of a node to itself connect nothing.
    """
    edges = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")) \
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("root"))).distinct()
    edges, state = _written(edges)
    while state[0]:
        around = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = around.groupBy("node").agg(F.min("root").alias("least"))
        up = around.filter(F.col("root") > F.col("node")).join(least, "node") \
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").filter(F.col("root") != F.col("least")) \
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges, after = _written(down.unionByName(least.withColumnRenamed("least", "root")).distinct())
        if after == state:
            break
        state = after
    return edges


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str, groups: list[str]) -> DataFrame:
    """Label every node with the least node of its component, as (node, component).

    ``nodes`` has column ``node``; ``memberships`` has ``node`` plus the group key
    columns, and nodes that share a group are connected. Each member is linked to
    the least member of its group, so a group costs one link per member.
    """
    members = materialize(memberships.select(node, *groups).distinct())
    heads = members.groupBy(*groups).agg(F.min(node).alias("_head"))
    roots = link_components(members.join(heads, groups), node, "_head")
    return nodes.select(node).distinct().join(roots.withColumnRenamed("node", node), node, "left") \
        .select(node, F.coalesce("root", node).alias("component"))
