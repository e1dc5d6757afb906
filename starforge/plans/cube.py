"""Sales totals for interactive reporting, and how well inferred order statuses hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.functions.columns import inferred_order_status, month_start
from starforge.operators.merge import latest_per_key
from starforge.operators.sizing import sized
from starforge.plans.sales import read_raw, transformed_sales, validate, with_transformed

CUBE_COLUMNS = ["order_month", "showroom_name", "model", "order_status", "payment_method"]
ORDER_VERSION = ["ingested_at", "car_id"]
TOTAL = "decimal(20,2)"
#: Each of these rows is counted in 32 groupings, which bounds the memory of a task.
ROWS_PER_TASK = 25_000


def order_amount() -> Column:
    """What an order brought in: the discounted price, or the list price where no discount was recorded."""
    return F.when(F.col("discounted_price") > 0, F.col("discounted_price")).otherwise(F.col("price")).cast(TOTAL)


def _inside(column: str) -> Column:
    """Whether a row is grouped by ``column``: each has a bit of the grouping number."""
    return F.col("grouping").bitwiseAND(F.lit(1 << CUBE_COLUMNS.index(column))) != 0


def cube_of(transformed: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Orders, customers and money for every combination of month, showroom, model, status and payment method.

    Each order counts once, in its latest version. Sales are first reduced to one row per finest
    combination and phone. All rows of a phone then go to one task, which counts each customer once
    in every grouping, so no repeated rows are moved. A task gets about ``rows_per_task`` rows however many there are.
    """
    orders = latest_per_key(transformed.select("order_id", "ingested_at", "car_id", "customer_phone", "profit_margin",
                                               month_start("order_date").alias("order_month"), *CUBE_COLUMNS[1:],
                                               order_amount().alias("amount")), "order_id", ORDER_VERSION)
    finest = sized(orders.groupBy(*CUBE_COLUMNS, "customer_phone").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"), F.sum("profit_margin").alias("discount")))
    # Sales without a phone count for no customer, so they may go anywhere.
    place = F.when(F.col("customer_phone").isNull(), F.xxhash64(*CUBE_COLUMNS)).otherwise(F.xxhash64("customer_phone"))
    spread = finest.df.withColumn("place", place).repartition(finest.rows // rows_per_task + 1, "place")
    groupings = F.explode(F.array(*[F.lit(n) for n in range(2 ** len(CUBE_COLUMNS))]))
    by_customer = spread.withColumn("grouping", groupings) \
        .select("place", "grouping", "customer_phone", "orders", "amount", "discount",
                *[F.when(_inside(c), F.col(c)).alias(c) for c in CUBE_COLUMNS]) \
        .groupBy("place", "grouping", *CUBE_COLUMNS, "customer_phone") \
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"), F.sum("discount").alias("discount"))
    totals = by_customer.groupBy("grouping", *CUBE_COLUMNS).agg(
        F.sum("orders").alias("orders"), F.count("customer_phone").alias("customers"),
        F.sum("amount").cast(TOTAL).alias("amount"), F.sum("discount").cast(TOTAL).alias("total_discount"))
    return totals.select(F.concat_ws(",", *[F.when(_inside(c), F.lit(c)) for c in CUBE_COLUMNS]).alias("grouped_by"), *CUBE_COLUMNS,
                         "orders", "customers", "amount", "total_discount")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals by every combination of month, showroom, model, status and payment method."""
    return cube_of(transformed_sales(spark, data_dir, mileage=False))


def inference_accuracy_of(valid: DataFrame) -> DataFrame:
    """How often each inferred status met each status that the same order settled on later.

    ``valid`` are price-valid records, copies of a record included. An order's latest record with a
    status is found by one aggregate, so no record is compared with all others of its order.
    """
    records = valid.select("car_id", "order_id", "ingested_at", "order_status", "payment_method").dropDuplicates(["car_id"])
    settled = latest_per_key(records.filter("order_status is not null").select("order_id", "ingested_at", "car_id", "order_status"),
                             "order_id", ORDER_VERSION) \
        .select("order_id", F.col("order_status").alias("settled_status"), F.col("ingested_at").alias("settled_at"))
    return records.filter("order_status is null").withColumn("inferred_status", inferred_order_status()) \
        .join(settled, "order_id").filter("settled_at > ingested_at") \
        .groupBy("inferred_status", "settled_status").agg(F.count(F.lit(1)).alias("records"))


def status_inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred order statuses against those that later corrections record."""
    return inference_accuracy_of(validate(read_raw(spark, data_dir))[0])


def _subset_sql(number: int) -> str:
    inside = [c for i, c in enumerate(CUBE_COLUMNS) if number >> i & 1]
    columns = ", ".join(c if c in inside else f"NULL AS {c}" for c in CUBE_COLUMNS)
    return f"""SELECT '{",".join(inside)}' AS grouped_by, {columns}, count(*) AS orders, count(DISTINCT customer_phone) AS customers,
      CAST(sum(amount) AS DECIMAL(20,2)) AS amount, CAST(sum(profit_margin) AS DECIMAL(20,2)) AS total_discount
      FROM latest {"GROUP BY " + ", ".join(inside) if inside else ""}"""


SALES_CUBE_SQL = with_transformed(""", latest AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CASE WHEN discounted_price > 0 THEN discounted_price ELSE price END AS amount FROM transformed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, car_id DESC) = 1)
""" + reduce(lambda a, b: f"{a}\nUNION ALL {b}", [_subset_sql(n) for n in range(2 ** len(CUBE_COLUMNS))]))

STATUS_INFERENCE_ACCURACY_SQL = """
WITH records AS (SELECT DISTINCT car_id, order_id, ingested_at, order_status, payment_method FROM car_sales_raw WHERE price >= 0)
SELECT CASE WHEN t.payment_method IS NOT NULL THEN 'Completed' ELSE 'Cancelled' END AS inferred_status,
  (SELECT arg_max(s.order_status, (s.ingested_at, s.car_id)) FROM records s
   WHERE s.order_id = t.order_id AND s.ingested_at > t.ingested_at AND s.order_status IS NOT NULL) AS settled_status, count(*) AS records
FROM records t WHERE t.order_status IS NULL AND settled_status IS NOT NULL GROUP BY ALL"""
