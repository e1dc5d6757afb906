"""Quarantine and repair operators for dirty tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starforge.operators.sizing import Sized, sized


def split_by_rule(df: DataFrame, rule: Column, keep_unknown: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows passing ``rule`` continue; the rest (``rule`` false or unknown) are rejected.

    With ``keep_unknown`` rows whose rule is NULL are rejected *and* kept, the
    behaviour of a filter that negates only the failing comparison.
    """
    kept = df.filter(F.coalesce(rule, F.lit(keep_unknown))) if keep_unknown else df.filter(rule)
    rejected = df.filter(~F.coalesce(rule, F.lit(False)))
    return kept, rejected


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    return df.fillna(defaults)


def replace_values(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    return df.replace(mapping, subset=[column])


def group_floor_mean(df: DataFrame, value: str, by: list[str], name: str) -> DataFrame:
    """floor(avg(value)) per group over non-NULL values; groups with none have no row."""
    return (df.filter(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.floor(F.avg(value)).alias(name)))


def impute_group_mean(df: DataFrame, value: str, by: list[str], means: Sized | None = None) -> DataFrame:
    """Fill NULL ``value`` with the floor of its group's mean.

    The means are aggregated (partial, then final) and materialised; the table
    of means is broadcast when its row count is small, so the large side is
    never shuffled for the repair. A NULL group key finds no mean. ``means`` of other rows
    (``group_floor_mean`` with the name ``_fill``) take the place of the rows' own.
    """
    means = means or sized(group_floor_mean(df, value, by, "_fill"))
    cond = None
    right = means.for_join()
    renamed = right.select(*[F.col(b).alias(f"_g_{b}") for b in by], "_fill")
    for b in by:
        c = F.col(b) == F.col(f"_g_{b}")
        cond = c if cond is None else cond & c
    dtype = dict(df.dtypes)[value]
    return (df.join(renamed, cond, "left")
            .withColumn(value, F.coalesce(F.col(value), F.col("_fill").cast(dtype)))
            .select(*df.columns))
