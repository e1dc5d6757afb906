"""Warehouse registries: which tables the fact load needs and in what order tables load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from starforge.operators.sizing import materialize


def resolve_registry(registry: DataFrame, tables: dict[str, DataFrame], name_col: str = "table_name",
                     id_col: str = "id") -> DataFrame:
    """Each distinct table the registry names, once, with its smallest id and row count.

    The registry is metadata: its distinct names are collected to pick the
    tables, and a name without a table is an error.
    """
    names = registry.groupBy(name_col).agg(F.min(id_col).alias("first_id"))
    wanted = [r[name_col] for r in names.select(name_col).collect()]
    missing = [n for n in wanted if n not in tables]
    if missing:
        raise KeyError(f"registry names tables that do not exist: {sorted(missing)}")
    if not wanted:
        return names.select(F.col(name_col).alias("table_name"), "first_id",
                            F.lit(0).cast("bigint").alias("row_count")).limit(0)
    counts = reduce(DataFrame.unionByName, [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("_name"), "row_count")
        for n in wanted])
    return (names.join(counts, names[name_col] == counts["_name"])
            .select(F.col(name_col).alias("table_name"), "first_id", "row_count"))


class DependencyCycle(ValueError):
    """The dependency registry contains a cycle."""


def load_levels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Level of every node: 0 when it needs nothing, else 1 + the greatest level it needs.

    ``edges`` has (table_name, needs); ``nodes`` has table_name. Levels are
    relaxed with joins until they stop changing; more rounds than nodes means
    a cycle. Each round is materialised so lineage stays short.
    """
    edges = edges.distinct()
    nodes = nodes.distinct()
    levels = nodes.withColumn("level", F.lit(0))
    n_nodes = nodes.count()
    for _ in range(n_nodes + 1):
        relaxed = (edges.join(levels.withColumnRenamed("table_name", "needs"), "needs")
                   .groupBy("table_name").agg((F.max("level") + 1).alias("new_level")))
        updated = materialize(levels.join(relaxed, "table_name", "left")
                              .select("table_name", F.greatest("level", F.coalesce("new_level", F.lit(0)))
                                      .alias("level")))
        changed = updated.join(levels.withColumnRenamed("level", "old"), "table_name").filter(
            F.col("level") != F.col("old")).limit(1).count()
        levels = updated
        if not changed:
            return levels.select("table_name", F.col("level").cast("int"))
    raise DependencyCycle("table dependencies form a cycle")


def dimension_load_order_of(dependencies: DataFrame, details: DataFrame, fact: str = "fact_orders") -> DataFrame:
    edges = dependencies.select(F.col("dimension_name").alias("table_name"), F.col("dependent_table").alias("needs"))
    fact_edges = details.select(F.lit(fact).alias("table_name"), F.col("table_name").alias("needs"))
    all_edges = edges.unionByName(fact_edges)
    nodes = (all_edges.select("table_name").unionByName(all_edges.select(F.col("needs").alias("table_name"))))
    return load_levels(all_edges, nodes)


def dimension_load_order(spark, data_dir: str) -> DataFrame:
    """Load level of every warehouse table from the dependency and fact registries."""
    return dimension_load_order_of(spark.read.parquet(f"{data_dir}/dimension_dependencies.parquet"),
                                   spark.read.parquet(f"{data_dir}/dim_details.parquet"))


# Load level of every table as the longest chain of needs below it (DuckDB SQL).
DIMENSION_LOAD_ORDER_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT dimension_name AS t, dependent_table AS n FROM dimension_dependencies
  UNION SELECT DISTINCT 'fact_orders', table_name FROM dim_details),
nodes AS (SELECT t AS name FROM edges UNION SELECT n FROM edges),
paths(name, depth) AS (
  SELECT name, 0 FROM nodes
  UNION ALL
  SELECT e.t, p.depth + 1 FROM paths p JOIN edges e ON e.n = p.name WHERE p.depth < 1000)
SELECT name AS table_name, CAST(max(depth) AS INTEGER) AS level FROM paths GROUP BY name"""
