"""Integrity checks the storage layer does not enforce: foreign keys, column
constraints and primary keys, each reported as rows rather than raised."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from starforge.functions.columns import WS, tuple_text


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def check_foreign_keys(tables: dict[str, DataFrame], relationships: list[ForeignKey]) -> DataFrame:
    """One row per relationship: orphans (child rows whose non-NULL key has no parent)
    and distinct orphan keys.

    The keys of all relationships of a child table are counted in one scan of it, and
    only the distinct ones meet the parents' keys. So the size of the join follows the
    parents, and a key with a third of all rows is one row in it.
    """
    by_child: dict[str, list[int]] = {}
    for number, fk in enumerate(relationships):
        by_child.setdefault(fk.child_table, []).append(number)

    def keys(table: str, columns: dict[int, str]) -> DataFrame:
        pairs = ", ".join(f"{number}, CAST({column} AS STRING)" for number, column in columns.items())
        return tables[table].selectExpr(f"stack({len(columns)}, {pairs}) AS (fk, key)").filter("key IS NOT NULL")

    children = reduce(DataFrame.unionByName, [
        keys(table, {n: relationships[n].child_column for n in numbers}).groupBy("fk", "key").agg(F.count(F.lit(1)).alias("n"))
        for table, numbers in by_child.items()])
    parents = reduce(DataFrame.unionByName, [keys(fk.parent_table, {n: fk.parent_column}) for n, fk in enumerate(relationships)])
    orphans = children.join(parents, ["fk", "key"], "left_anti").groupBy("fk") \
        .agg(F.sum("n").alias("orphans"), F.count(F.lit(1)).alias("distinct_orphan_keys"))
    names = tables[relationships[0].child_table].sparkSession.createDataFrame(
        [(n, fk.child_table, fk.child_column, fk.parent_table) for n, fk in enumerate(relationships)],
        "fk int, child_table string, child_column string, parent_table string")
    return names.join(orphans, "fk", "left").select("child_table", "child_column", "parent_table",
                                                    F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"),
                                                    F.coalesce("distinct_orphan_keys", F.lit(0)).cast("bigint").alias("distinct_orphan_keys"))


def check_column_constraints(tables: dict[str, DataFrame], not_null: dict[str, list[str]],
                             max_length: dict[str, dict[str, int]],
                             default_length: int | None = None) -> DataFrame:
    """One row per violated constraint: table, column, rule and violating rows.

    Each table is scanned once: every constraint is a ``count_if`` in one
    aggregate. ``default_length`` applies to string columns without their own limit.
    """
    parts = []
    for name, df in tables.items():
        checks = []
        for c in not_null.get(name, []):
            checks.append((c, "not_null", F.col(c).isNull()))
        limits = dict(max_length.get(name, {}))
        if default_length is not None:
            for f in df.schema.fields:
                if f.dataType.simpleString() == "string":
                    limits.setdefault(f.name, default_length)
        for c, n in limits.items():
            checks.append((c, "max_length", F.char_length(F.col(c)) > n))
        if not checks:
            continue
        agg = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(checks)])
        stack = ", ".join(f"'{c}', '{rule}', _v{i}" for i, (c, rule, _) in enumerate(checks))
        parts.append(agg.selectExpr(f"'{name}' AS table_name",
                                    f"stack({len(checks)}, {stack}) AS (column_name, rule, violations)"))
    out = reduce(DataFrame.unionByName, parts)
    return out.filter(F.col("violations") > 0)


def check_primary_key(df: DataFrame, table_name: str, key_columns: list[str]) -> DataFrame:
    """Key values that repeat or have a NULL part (all NULL-part rows form one group)."""
    return (df.select(tuple_text(key_columns).alias("key_value"))
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter((F.col("occurrences") > 1) | F.col("key_value").isNull())
            .select(F.lit(table_name).alias("table_name"),
                    F.lit(",".join(key_columns)).alias("key_columns"),
                    "key_value", "occurrences"))


def check_primary_keys(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [check_primary_key(df, n, k) for n, df, k in checks])


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: NULLs, blank strings and exact distinct non-NULL values.

    Nulls and blanks come from one aggregate. Distinct counts unpivot every
    value to (column, text) and deduplicate with partial aggregation, so a hot
    value collapses before the shuffle; text is compared exactly.
    """
    fields = df.schema.fields
    strings = {f.name for f in fields if f.dataType.simpleString() == "string"}
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
                    *[F.count_if(F.col(f.name).rlike(f"^{WS}*$")).alias(f"b{i}") if f.name in strings
                      else F.lit(0).cast("bigint").alias(f"b{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"'{f.name}', n{i}, b{i}" for i, f in enumerate(fields))
    nulls = counts.selectExpr(f"stack({len(fields)}, {stack}) AS (column_name, nulls, blanks)")
    value_stack = ", ".join(f"'{f.name}', CAST(`{f.name}` AS STRING)" for f in fields)
    distinct = (df.selectExpr(f"stack({len(fields)}, {value_stack}) AS (column_name, value)")
                .filter(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (nulls.join(distinct, "column_name", "left")
            .select("column_name", F.col("nulls").cast("bigint"), F.col("blanks").cast("bigint"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))
