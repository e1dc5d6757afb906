"""Golden rows of the cleaning and transformation rules, including odd inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.operators.cleaning import impute_group_mean
from starforge.plans.sales import validate


def test_status_then_payment_inference(spark):
    rows = [(None, "Cash"), (None, None), ("Cancelled", None), ("Completed", None), ("Pending", None),
            ("Cancelled", "Cash"), ("Returned", None)]
    df = spark.createDataFrame(rows, "order_status string, payment_method string")
    out = (df.withColumn("order_status", C.inferred_order_status())
           .withColumn("payment_method", C.inferred_payment_method()))
    assert [tuple(r) for r in out.collect()] == [
        ("Completed", "Cash"), ("Cancelled", "Not Required"), ("Cancelled", "Not Required"),
        ("Completed", "Unknown"), ("Pending", "Not Initiated"), ("Cancelled", "Cash"), ("Returned", None)]


def test_price_split_and_profit_margin(spark):
    rows = [(30000, 27000.0), (30000, 0.0), (30000, None), (0, 100.0), (-1, 0.0), (None, 0.0), (None, 500.0)]
    df = spark.createDataFrame(rows, "price int, discounted_price float").withColumn("k", F.monotonically_increasing_id())
    for c in ["sales_rep_experience_years", "order_amount"]:
        df = df.withColumn(c, F.lit(None).cast("int"))
    kept, rejected = validate(df)
    assert sorted(r["price"] for r in kept.collect()) == [0, 30000, 30000, 30000]
    assert sorted((r["price"] is None, r["price"]) for r in rejected.collect()) == [
        (False, -1), (True, None), (True, None)]
    coded, _ = validate(df, keep_unknown=True)
    assert coded.count() == 6
    margins = df.select(C.profit_margin("price", F.col("discounted_price").cast("decimal(10,2)")).alias("m"))
    assert [r["m"] for r in margins.collect()] == [
        Decimal("3000.00"), Decimal("0.00"), None, Decimal("-100.00"), Decimal("0.00"), Decimal("0.00"), None]


def test_warranty_parse_and_expiry(spark):
    rows = [("3 years", "2023-05-10"), (None, "2023-05-10"), ("1 years", "2024-02-29"), ("1 years", "2023-02-28"),
            ("4", "2024-02-29"), ("1 year", "2023-05-10"), ("2 years", None), ("2.5 years", "2023-01-01"),
            ("three years", "2023-01-01"), ("99999999999", "2023-01-01")]
    df = spark.createDataFrame(rows, "w string, d string").withColumn("d", F.to_date("d"))
    out = df.select(C.parse_quantity("w").alias("y")).withColumn("_", F.lit(1))
    years = [r["y"] for r in out.collect()]
    assert years == [3, 0, 1, 1, 4, None, 2, None, None, None]
    exp = df.select(C.add_years("d", C.parse_quantity("w")).alias("e")).collect()
    assert [r["e"] for r in exp[:7]] == [dt.date(2026, 5, 10), dt.date(2023, 5, 10), dt.date(2025, 2, 28),
                                        dt.date(2024, 2, 28), dt.date(2028, 2, 29), None, None]


def test_mileage_imputation(spark):
    rows = [("a", 10), ("a", 13), ("a", None), ("b", None), ("b", None), (None, 20), (None, None)]
    df = spark.createDataFrame(rows, "model string, mileage int")
    out = sorted(((r["model"] or ""), r["mileage"] if r["mileage"] is not None else -1)
                 for r in impute_group_mean(df, "mileage", ["model"]).collect())
    assert out == sorted([("a", 10), ("a", 13), ("a", 11), ("b", -1), ("b", -1), ("", 20), ("", -1)])


@pytest.mark.parametrize("name,expected", [
    ("ana lee", "ana.lee@example.com"), ("  Zoë   Ortiz  ", "zoë.ortiz@example.com"),
    ("mono", None), ("", None), ("a\tb c", "a.b@example.com"), (None, None)])
def test_derive_email(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(C.derive_email("n").alias("e")).first()["e"] == expected


def test_error_category(spark):
    # Made-up error messages for the test.
    rows = [("Timeout after 30 s\nTraceback line 12",), ("  Disk 3 full on node 17  ",), (None,)]
    df = spark.createDataFrame(rows, "m string")
    got = [r["c"] for r in df.select(C.first_line_category("m").alias("c")).collect()]
    assert got == ["Timeout after N s", "Disk N full on node N", None]
