"""Generic relational operators: projection, alignment, distinct, counts, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform ``df`` to ``schema``: target order and types, typed NULLs for missing
    columns, extra columns dropped, every row kept."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def distinct_count(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct tuples, a tuple with NULL parts counting like any other."""
    return df.select(*columns).distinct().agg(F.count(F.lit(1)).alias("configurations"))


def preview_rows(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order: a repeatable top-n (partial sort per task)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
