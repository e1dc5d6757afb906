"""Learned estimates meet their hold-out quality bars."""

from pyspark.sql import functions as F

from starforge.plans import models as M
from starforge.plans.sales import read_raw, transformed_sales, validate


def test_cancellation_auc_on_holdout(spark, data_root):
    data = f"{data_root}/sf0.1"
    valid, _ = validate(read_raw(spark, data))
    scores = M.predict_cancellation_of(valid)
    cars = M.one_per_car(valid)
    labels = cars.filter(F.col("order_status").isin(M.LABELLED_STATUSES) & M.is_holdout()).select(
        "car_id", (F.col("order_status") == "Cancelled").cast("double").alias("label"))
    joined = scores.join(labels, "car_id").withColumnRenamed("p_cancelled", "score")
    assert joined.count() >= 2000
    assert M.roc_auc(joined) >= 0.62
    expected = cars.filter(F.col("order_status").isNull() | (
        F.col("order_status").isin(M.LABELLED_STATUSES) & M.is_holdout())).count()
    assert scores.count() == expected
    assert scores.filter((F.col("p_cancelled") < 0) | (F.col("p_cancelled") > 1)).count() == 0


def test_mileage_holdout_error_and_bounds(spark, sf01):
    valid, _ = validate(read_raw(spark, sf01))
    pred = M.predict_mileage_of(valid)
    cars = M.one_per_car(valid)
    held = cars.filter(F.col("mileage").isNotNull() & M.is_holdout())
    mae = pred.join(held, "car_id").agg(F.avg(F.abs(F.col("predicted_mileage") - F.col("mileage")))).first()[0]
    assert mae <= 1.5
    train = cars.filter(F.col("mileage").isNotNull() & ~M.is_holdout()).groupBy("fuel_type").agg(
        F.min("mileage").alias("lo"), F.max("mileage").alias("hi"))
    out = pred.join(cars.select("car_id", "fuel_type"), "car_id").join(train, "fuel_type")
    assert out.filter((F.col("predicted_mileage") < F.col("lo")) | (F.col("predicted_mileage") > F.col("hi"))).count() == 0
    assert pred.filter(F.col("predicted_mileage").isNull()).count() == 0


def test_auc_of_known_ranking(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.4, 1.0), (0.5, 0.0), (0.8, 1.0)], "score double, label double")
    assert abs(M.roc_auc(df) - 0.75) < 1e-9


def test_forecast_shapes(spark, sf001):
    out = M.forecast_monthly_orders_of(transformed_sales(spark, sf001), horizon=2)
    rooms = transformed_sales(spark, sf001).filter(F.col("order_date").isNotNull()).select("showroom_name").distinct()
    assert out.count() == 2 * rooms.filter(F.col("showroom_name").isNotNull()).count()
    assert out.filter(F.col("forecast_orders") < 0).count() == 0


def test_forecast_extrapolates_a_linear_series(spark):
    import datetime as dt
    rows, oid = [], 0
    for month, n in [(1, 1), (2, 2), (3, 3)]:
        for _ in range(n):
            oid += 1
            rows.append((dt.date(2024, month, 5), "North", oid))
    df = spark.createDataFrame(rows, "order_date date, showroom_name string, order_id long")
    out = sorted((r["month"], round(r["forecast_orders"], 6), r["history_months"])
                 for r in M.forecast_monthly_orders_of(df, horizon=2).collect())
    assert out == [(dt.date(2024, 4, 1), 4.0, 3), (dt.date(2024, 5, 1), 5.0, 3)]
