"""Approximate aggregates stay within their error bounds of the exact answers."""

from pyspark.sql import functions as F

from starforge.plans import reports as R
from starforge.plans.sales import transformed_sales


def test_distinct_estimates_within_five_percent(spark, data_root):
    transformed = transformed_sales(spark, f"{data_root}/sf0.1")
    est = R.approx_distinct_customers_by_showroom_of(transformed)
    exact = (transformed.filter(F.col("customer_phone").isNotNull()).groupBy("showroom_name")
             .agg(F.count_distinct("customer_phone").alias("exact"), F.count(F.lit(1)).alias("n")))
    joined = est.join(exact, est["showroom_name"].eqNullSafe(exact["showroom_name"])).collect()
    assert joined and all(abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"] and r["rows"] == r["n"]
                          for r in joined)
    monthly = R.approx_distinct_customers_by_month_of(transformed)
    exact_m = (transformed.filter(F.col("customer_phone").isNotNull() & F.col("order_date").isNotNull())
               .groupBy(F.trunc("order_date", "month").alias("month"))
               .agg(F.count_distinct("customer_phone").alias("exact"), F.count_distinct("order_id").alias("o")))
    rows = monthly.join(exact_m, "month").collect()
    assert rows and all(abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"] and r["orders"] == r["o"]
                        for r in rows)


def test_quantiles_within_rank_error(spark, sf01):
    transformed = transformed_sales(spark, sf01)
    est = {r["model"]: r for r in R.approx_discount_quantiles_by_model_of(transformed).collect()}
    values = {}
    for r in transformed.filter(F.col("discounted_price") > 0).select("model", "discounted_price").collect():
        values.setdefault(r["model"], []).append(r["discounted_price"])
    assert set(est) == set(values)
    for model, vals in values.items():
        vals.sort()
        n = len(vals)
        row = est[model]
        assert row["rows"] == n and row["p10"] <= row["p50"] <= row["p90"]
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (model, col)
