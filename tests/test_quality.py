"""Integrity checks find planted violations and nothing else."""

from pyspark.sql import functions as F

from starforge.operators.quality import (ForeignKey, check_column_constraints, check_foreign_keys,
                                         check_primary_key, profile_columns)
from starforge.operators.relational import align_to_schema


def test_orphans_are_counted(spark):
    child = spark.createDataFrame([(1,), (9,), (None,), (9,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    out = check_foreign_keys({"c": child, "p": parent}, [ForeignKey("c", "k", "p", "k")]).first()
    assert (out["orphans"], out["distinct_orphan_keys"]) == (2, 1)


def test_column_constraints(spark):
    df = spark.createDataFrame([(None,), ("x" * 256,), ("ok",)], "color string")
    out = {(r["rule"], r["violations"]) for r in
           check_column_constraints({"dim_color": df}, {"dim_color": ["color"]}, {}, 255).collect()}
    assert out == {("not_null", 1), ("max_length", 1)}


def test_primary_key_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)], "a long, b string")
    single = {(r["key_value"], r["occurrences"]) for r in check_primary_key(df, "t", ["a"]).collect()}
    assert single == {("1", 2), (None, 1)}
    pair = {(r["key_value"], r["occurrences"]) for r in check_primary_key(df, "t", ["a", "b"]).collect()}
    assert pair == {("1|a", 2), (None, 2)}


def test_align_to_schema(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([("1", "x"), ("1", "x")], "b string, x string")
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    out = align_to_schema(df, target)
    assert out.columns == ["a", "b"] and [tuple(r) for r in out.collect()] == [(None, "1"), (None, "1")]


def test_profile_counts(spark):
    df = spark.createDataFrame([("a", 1), (" ", None), ("", 1), (None, 2), ("a", 2)], "s string, n int")
    got = {r["column_name"]: (r["nulls"], r["blanks"], r["distinct_values"]) for r in profile_columns(df).collect()}
    assert got == {"s": (1, 2, 3), "n": (1, 0, 2)}
    assert profile_columns(df.filter(F.lit(False))).count() == 2
