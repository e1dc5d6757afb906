"""Monthly sales as they stood at every later month end, to explain how late records and corrections changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.functions.columns import month_start
from starforge.operators.merge import latest_per_key
from starforge.operators.sizing import materialize
from starforge.plans.cube import ORDER_VERSION, TOTAL, order_amount
from starforge.plans.sales import transformed_sales, with_transformed

FIGURES = ["orders", "completed", "cancelled", "completed_amount"]


def sales_as_reported(transformed: DataFrame) -> DataFrame:
    """One row per order month and month end with at least one known order.

    An order's version counts from the month end after it landed until the next one
    replaces it. So each version adds to the figures once and is taken off once, and the
    figures of a month end are running totals of these changes. No sale is repeated for
    every month end, only the monthly figures are.
    """
    completed = F.col("order_status") == "Completed"
    version = latest_per_key(transformed.select(
        "order_id", F.last_day("ingested_at").alias("as_of"), *ORDER_VERSION, month_start("order_date").alias("order_month"),
        F.lit(1).alias("orders"), F.when(completed, 1).otherwise(0).alias("completed"),
        F.when(F.col("order_status") == "Cancelled", 1).otherwise(0).alias("cancelled"),
        F.when(completed, order_amount()).otherwise(0).cast(TOTAL).alias("completed_amount")), ["order_id", "as_of"], ORDER_VERSION)
    replaced = F.lead("as_of").over(Window.partitionBy("order_id").orderBy("as_of"))
    events = F.array(F.struct("as_of", F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("as_of"), F.lit(-1).alias("sign")))
    changes = materialize(
        version.withColumn("replaced", replaced).select("order_month", *FIGURES, F.explode(events).alias("event"))
        .filter("event.as_of is not null").groupBy("order_month", F.col("event.as_of").alias("as_of"))
        .agg(*[F.sum(F.col(c) * F.col("event.sign")).alias(c) for c in FIGURES]))
    last = changes.agg(F.max("as_of")).first()[0]
    by_month = Window.partitionBy("order_month").orderBy("as_of")
    until = F.coalesce(F.add_months(month_start(F.lead("as_of").over(by_month)), -1), month_start(F.lit(last).cast("date")))
    totals = changes.select("order_month", "as_of", until.alias("until"), *[F.sum(c).over(by_month).alias(c) for c in FIGURES])
    months = F.explode(F.sequence(month_start("as_of"), "until", F.expr("interval 1 month")))
    return totals.filter("orders > 0").select("order_month", months.alias("month"), *FIGURES).select(
        "order_month", F.last_day("month").alias("as_of"), *[F.col(c).cast("bigint").alias(c) for c in FIGURES[:3]],
        F.col("completed_amount").cast(TOTAL).alias("completed_amount"))


def monthly_sales_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's orders and completed amount as known at every month end since."""
    return sales_as_reported(transformed_sales(spark, data_dir, mileage=False))


# Every month end looks up the latest known version of each order.
MONTHLY_SALES_AS_REPORTED_SQL = with_transformed(""", ends AS (
  SELECT last_day(CAST(m AS DATE)) AS as_of FROM (SELECT unnest(generate_series(date_trunc('month', min(ingested_at)),
    date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS m FROM transformed)
), known AS (
  SELECT as_of, t.* FROM ends JOIN transformed t ON CAST(t.ingested_at AS DATE) <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY ingested_at DESC, car_id DESC) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, as_of, count(*) AS orders,
  count(*) FILTER (order_status = 'Completed') AS completed, count(*) FILTER (order_status = 'Cancelled') AS cancelled,
  CAST(coalesce(sum(CASE WHEN discounted_price > 0 THEN discounted_price ELSE price END)
    FILTER (order_status = 'Completed'), 0) AS DECIMAL(20,2)) AS completed_amount
FROM known GROUP BY ALL""")
