"""Dense keys: 1..n in natural order, NULLs first, identical under any partitioning."""

import pytest
from pyspark.sql import functions as F

from starforge.operators import keys as K


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_keys_follow_natural_order(spark, partitions):
    rows = [("Red",), ("Blue",), ("Red",), ("Custom",), (None,), ("blue",), (" Blue",)] * 3
    df = spark.createDataFrame(rows, "color string").repartition(partitions).distinct()
    keyed = K.assign_dense_keys(df, ["color"], "color_id", partitions=partitions)
    got = sorted((r["color_id"], r["color"]) for r in keyed.df.collect())
    expected_order = [None, " Blue", "Blue", "Custom", "Red", "blue"]
    assert got == list(enumerate(expected_order, start=1))
    assert keyed.rows == 6


def test_dense_keys_composite_and_large(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("a"), F.when(F.col("id") % 5 == 0, None)
                                  .otherwise(F.col("id") % 11).alias("b")).distinct()
    keyed = K.assign_dense_keys(df.repartition(9), ["a", "b"], "k", partitions=5).df
    rows = [(r["a"], r["b"], r["k"]) for r in keyed.collect()]
    expected = sorted(((a, b) for a, b, _ in rows), key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    by_key = [(a, b) for a, b, _ in sorted(rows, key=lambda t: t[2])]
    assert by_key == expected
    assert [k for _, _, k in sorted(rows, key=lambda t: t[2])] == list(range(1, len(rows) + 1))


def test_lookup_null_safe_and_plain(spark):
    dim = spark.createDataFrame([(1, "a", None), (2, "a", "x")], "k long, p string, q string")
    rows = spark.createDataFrame([("a", None), ("a", "x"), ("b", None), (None, None)], "p string, q string")
    safe = K.lookup_key(rows, dim, ["p", "q"], "k", null_safe=True, keep=True)
    assert sorted(((r["p"], r["q"], r["k"]) for r in safe.collect()), key=str) == sorted(
        [("a", None, 1), ("a", "x", 2), ("b", None, None), (None, None, None)], key=str)
    plain = K.lookup_key(rows, dim, ["p", "q"], "k", null_safe=False, keep=True)
    assert sorted(((r["p"], r["q"], r["k"]) for r in plain.collect()), key=str) == sorted(
        [("a", None, None), ("a", "x", 2), ("b", None, None), (None, None, None)], key=str)
