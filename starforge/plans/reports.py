"""Reports over the sales stages: volumes, discounts, lead times, reps, customers.

Each report is an operator on a DataFrame (``*_of``) plus a job that reads the
raw table from a folder and runs it. Aggregations use partial (map-side)
aggregation, so a hot showroom, model or rep collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.functions import columns as C
from starforge.operators.cleaning import group_floor_mean
from starforge.operators.merge import latest_per_key
from starforge.operators.relational import align_to_schema, distinct_count, preview_rows
from starforge.operators.quality import profile_columns
from starforge.plans.sales import read_raw, transformed_sales, validate, with_transformed
from starforge.schemas import DIM_CUSTOMER_SCHEMA, MONEY


def rows_count():
    return F.count(F.lit(1))


def orders_by_showroom_status_of(transformed: DataFrame) -> DataFrame:
    return (transformed.groupBy("showroom_name", "order_status")
            .agg(rows_count().alias("orders"), F.sum("profit_margin").alias("total_discount")))


def sales_by_showroom_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and total discount given, by showroom and order status."""
    return orders_by_showroom_status_of(transformed_sales(spark, data_dir, mileage=False))


SALES_BY_SHOWROOM_STATUS_SQL = with_transformed("""
SELECT showroom_name, order_status, count(*) AS orders, sum(profit_margin) AS total_discount
FROM transformed GROUP BY ALL""")


def monthly_sales_by_model_of(transformed: DataFrame) -> DataFrame:
    return (transformed.groupBy(C.month_start("order_date").alias("month"), "model")
            .agg(rows_count().alias("units"), F.sum("price").cast("bigint").alias("list_value"),
                 F.sum("profit_margin").alias("discount_total")))


def monthly_sales_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units, list value and discount given per car model."""
    return monthly_sales_by_model_of(transformed_sales(spark, data_dir, mileage=False))


MONTHLY_SALES_BY_MODEL_SQL = with_transformed("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, model, count(*) AS units,
  CAST(sum(price) AS BIGINT) AS list_value, sum(profit_margin) AS discount_total
FROM transformed GROUP BY ALL""")


def top_sales_reps_of(transformed: DataFrame, n: int = 10) -> DataFrame:
    """Reps with the most completed orders; the amount counts each (order, car) once."""
    value = F.when(F.col("discounted_price") > 0, F.col("discounted_price")).otherwise(
        F.col("price").cast(MONEY))
    rows = (transformed.filter((F.col("order_status") == "Completed") & F.col("sales_rep_name").isNotNull())
            .select("sales_rep_name", "sales_rep_phone", "order_id", "car_id", value.alias("value"))
            .dropDuplicates(["sales_rep_name", "sales_rep_phone", "order_id", "car_id"]))
    per_order = rows.groupBy("sales_rep_name", "sales_rep_phone", "order_id").agg(F.sum("value").alias("value"))
    per_rep = per_order.groupBy("sales_rep_name", "sales_rep_phone").agg(
        rows_count().alias("orders"), F.sum("value").cast("decimal(20,2)").alias("amount"))
    order = [F.col("orders").desc(), F.col("amount").desc(), F.col("sales_rep_name").asc(),
             F.col("sales_rep_phone").asc_nulls_first()]
    top = per_rep.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "sales_rep_name", "sales_rep_phone", "orders", "amount")


def top_sales_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reps with the most completed orders and the amount they brought in."""
    return top_sales_reps_of(transformed_sales(spark, data_dir, mileage=False))


TOP_SALES_REPS_SQL = with_transformed("""
, rows AS (
  SELECT DISTINCT ON (sales_rep_name, sales_rep_phone, order_id, car_id)
    sales_rep_name, sales_rep_phone, order_id, car_id,
    CASE WHEN discounted_price > 0 THEN discounted_price ELSE CAST(price AS DECIMAL(10,2)) END AS value
  FROM transformed WHERE order_status = 'Completed' AND sales_rep_name IS NOT NULL
), per_rep AS (
  SELECT sales_rep_name, sales_rep_phone, count(DISTINCT order_id) AS orders,
    CAST(sum(value) AS DECIMAL(20,2)) AS amount FROM rows GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, amount DESC, sales_rep_name, sales_rep_phone NULLS FIRST) AS INTEGER) AS rank,
  sales_rep_name, sales_rep_phone, orders, amount
FROM per_rep ORDER BY rank LIMIT 10""")


def repeat_customers_of(transformed: DataFrame) -> DataFrame:
    return (transformed.filter(F.col("customer_phone").isNotNull())
            .groupBy("customer_phone")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
            .filter(F.col("orders") >= 2))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers (by phone) with at least two orders, with first and last order dates."""
    return repeat_customers_of(transformed_sales(spark, data_dir, mileage=False))


REPEAT_CUSTOMERS_SQL = with_transformed("""
SELECT customer_phone, count(DISTINCT order_id) AS orders, min(order_date) AS first_order,
  max(order_date) AS last_order
FROM transformed WHERE customer_phone IS NOT NULL GROUP BY ALL HAVING count(DISTINCT order_id) >= 2""")


def discount_rate_by_model_of(transformed: DataFrame) -> DataFrame:
    return (transformed.filter((F.col("price") > 0) & (F.col("discounted_price") > 0))
            .groupBy("model")
            .agg(rows_count().alias("discounted_sales"),
                 F.avg(F.col("profit_margin").cast("double") / F.col("price")).alias("mean_discount_rate")))


def discount_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discount rate per model over sales that recorded a discount."""
    return discount_rate_by_model_of(transformed_sales(spark, data_dir, mileage=False))


DISCOUNT_RATE_BY_MODEL_SQL = with_transformed("""
SELECT model, count(*) AS discounted_sales, avg(CAST(profit_margin AS DOUBLE) / price) AS mean_discount_rate
FROM transformed WHERE price > 0 AND discounted_price > 0 GROUP BY ALL""")


def delivery_lead_time_by_showroom_of(transformed: DataFrame) -> DataFrame:
    days = F.datediff("expected_delivery_date", "order_date")
    return (transformed.filter(F.col("order_date").isNotNull() & F.col("expected_delivery_date").isNotNull())
            .groupBy("showroom_name")
            .agg(rows_count().alias("orders"), F.avg(days).alias("mean_days"), F.max(days).cast("int").alias("max_days")))


def delivery_lead_time_by_showroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to expected delivery, per showroom."""
    return delivery_lead_time_by_showroom_of(transformed_sales(spark, data_dir, mileage=False))


DELIVERY_LEAD_TIME_BY_SHOWROOM_SQL = with_transformed("""
SELECT showroom_name, count(*) AS orders, avg(expected_delivery_date - order_date) AS mean_days,
  CAST(max(expected_delivery_date - order_date) AS INTEGER) AS max_days
FROM transformed WHERE order_date IS NOT NULL AND expected_delivery_date IS NOT NULL GROUP BY ALL""")


def warranty_expiring_orders_of(transformed: DataFrame, start: str = "2026-01-01",
                                end: str = "2026-06-30") -> DataFrame:
    exp = F.col("warranty_expiration_date")
    return (transformed.filter((exp >= F.lit(start).cast("date")) & (exp <= F.lit(end).cast("date")))
            .groupBy(C.month_start(exp).alias("expiry_month"), "showroom_name")
            .agg(F.count_distinct("order_id").alias("orders")))


def warranty_expiring_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose warranty expires in the first half of 2026, by expiry month and showroom."""
    return warranty_expiring_orders_of(transformed_sales(spark, data_dir, mileage=False))


WARRANTY_EXPIRING_ORDERS_SQL = with_transformed("""
SELECT CAST(date_trunc('month', warranty_expiration_date) AS DATE) AS expiry_month, showroom_name,
  count(DISTINCT order_id) AS orders
FROM transformed WHERE warranty_expiration_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
GROUP BY ALL""")


def cancellation_rate_by_payment_of(transformed: DataFrame) -> DataFrame:
    return (transformed.groupBy("payment_method")
            .agg(rows_count().alias("orders"), F.count_if(F.col("order_status") == "Cancelled").alias("cancelled"))
            .withColumn("cancel_share", F.col("cancelled") / F.col("orders")))


def cancellation_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled orders per payment method, after status and payment inference."""
    return cancellation_rate_by_payment_of(transformed_sales(spark, data_dir, mileage=False))


CANCELLATION_RATE_BY_PAYMENT_SQL = with_transformed("""
SELECT payment_method, count(*) AS orders, count_if(order_status = 'Cancelled') AS cancelled,
  count_if(order_status = 'Cancelled') / count(*) AS cancel_share
FROM transformed GROUP BY ALL""")


def late_arrivals_by_month_of(raw: DataFrame, days: int = 30) -> DataFrame:
    late = F.col("order_date").isNotNull() & (F.datediff(F.to_date("ingested_at"), F.col("order_date")) > days)
    return (raw.groupBy(C.month_start(F.to_date("ingested_at")).alias("ingest_month"))
            .agg(rows_count().alias("rows"), F.count_if(late).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("rows")))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing month, raw records that arrived more than 30 days after their order."""
    return late_arrivals_by_month_of(read_raw(spark, data_dir))


LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS ingest_month, count(*) AS rows,
  count_if(order_date IS NOT NULL AND CAST(ingested_at AS DATE) - order_date > 30) AS late,
  count_if(order_date IS NOT NULL AND CAST(ingested_at AS DATE) - order_date > 30) / count(*) AS late_share
FROM car_sales_raw GROUP BY ALL"""


def showroom_monthly_rank_of(transformed: DataFrame) -> DataFrame:
    """Monthly orders per showroom, dense rank within the month, running total per showroom.

    The windows run over the aggregated (month, showroom) table, never over raw rows.
    """
    monthly = (transformed.filter(F.col("order_date").isNotNull() & F.col("showroom_name").isNotNull())
               .groupBy(C.month_start("order_date").alias("month"), "showroom_name")
               .agg(rows_count().alias("orders")))
    by_month = Window.partitionBy("month").orderBy(F.col("orders").desc())
    running = Window.partitionBy("showroom_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month", "showroom_name", "orders",
                          F.dense_rank().over(by_month).cast("int").alias("rank"),
                          F.sum("orders").over(running).cast("bigint").alias("cumulative_orders"))


def showroom_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank showrooms by orders within each month, with each showroom's running total."""
    return showroom_monthly_rank_of(transformed_sales(spark, data_dir, mileage=False))


SHOWROOM_MONTHLY_RANK_SQL = with_transformed("""
, monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, showroom_name, count(*) AS orders
  FROM transformed WHERE order_date IS NOT NULL AND showroom_name IS NOT NULL GROUP BY ALL)
SELECT month, showroom_name, orders,
  CAST(dense_rank() OVER (PARTITION BY month ORDER BY orders DESC) AS INTEGER) AS rank,
  CAST(sum(orders) OVER (PARTITION BY showroom_name ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS cumulative_orders
FROM monthly""")


def namesake_customers_of(raw: DataFrame) -> DataFrame:
    return (raw.filter(F.col("customer_name").isNotNull()).groupBy("customer_name")
            .agg(F.count_distinct("customer_phone").alias("phones"), F.count_distinct("order_id").alias("orders"))
            .filter(F.col("phones") >= 2))


def namesake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names shared by customers with different phones."""
    return namesake_customers_of(read_raw(spark, data_dir))


NAMESAKE_CUSTOMERS_SQL = """
SELECT customer_name, count(DISTINCT customer_phone) AS phones, count(DISTINCT order_id) AS orders
FROM car_sales_raw WHERE customer_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT customer_phone) >= 2"""

CAR_COLUMNS = ["make", "model", "engine_type", "mileage", "fuel_type", "price", "color"]


def car_join_fanout_of(transformed: DataFrame) -> DataFrame:
    """Rows a join of sales to the car dimension on model alone would produce, per model."""
    sales = transformed.filter(F.col("model").isNotNull()).groupBy("model").agg(rows_count().alias("sales"))
    members = (transformed.filter(F.col("model").isNotNull()).select(*CAR_COLUMNS).distinct()
               .groupBy("model").agg(rows_count().alias("members")))
    return (sales.join(members, "model")
            .select("model", "sales", "members", (F.col("sales") * F.col("members")).alias("joined_rows")))


def car_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How joining sales to cars on model alone multiplies rows, model by model."""
    return car_join_fanout_of(transformed_sales(spark, data_dir))


CAR_JOIN_FANOUT_SQL = with_transformed("""
, sales AS (SELECT model, count(*) AS sales FROM transformed WHERE model IS NOT NULL GROUP BY model)
, members AS (SELECT model, count(*) AS members FROM (SELECT DISTINCT make, model, engine_type, mileage,
    fuel_type, price, color FROM transformed WHERE model IS NOT NULL) GROUP BY model)
SELECT s.model, sales, members, sales * members AS joined_rows FROM sales s JOIN members m ON s.model = m.model""")


def reject_summary_by_file_of(raw: DataFrame) -> DataFrame:
    null_price, negative = F.col("price").isNull(), F.col("price") < 0
    return (raw.groupBy("source_file")
            .agg(rows_count().alias("rows"), F.count_if(null_price).alias("null_price"),
                 F.count_if(negative).alias("negative_price"))
            .withColumn("rejected", F.col("null_price") + F.col("negative_price"))
            .filter(F.col("rejected") > 0))


def reject_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed extract, rows quarantined for a missing or negative price."""
    return reject_summary_by_file_of(read_raw(spark, data_dir))


REJECT_SUMMARY_BY_FILE_SQL = """
SELECT source_file, count(*) AS rows, count_if(price IS NULL) AS null_price,
  count_if(coalesce(price < 0, false)) AS negative_price,
  count_if(price IS NULL) + count_if(coalesce(price < 0, false)) AS rejected
FROM car_sales_raw GROUP BY ALL HAVING count_if(price IS NULL OR price < 0) > 0"""


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, blank strings and exact distinct counts of every raw column."""
    return profile_columns(read_raw(spark, data_dir))


# Unicode white space (the characters Java's (?U)\s matches), as an RE2 class.
_BLANK_RE2 = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*"


def _profile_sql() -> str:
    from starforge.schemas import RAW_FIELDS
    from pyspark.sql import types as T
    parts = []
    for name, dtype in RAW_FIELDS:
        blanks = (f"count_if(regexp_full_match({name}, '{_BLANK_RE2}'))" if isinstance(dtype, T.StringType)
                  else "0")
        parts.append(f"SELECT '{name}' AS column_name, CAST(count(*) - count({name}) AS BIGINT) AS nulls, "
                     f"CAST({blanks} AS BIGINT) AS blanks, CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values "
                     f"FROM car_sales_raw")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = _profile_sql()


def duplicate_order_report_of(raw: DataFrame) -> DataFrame:
    """Orders seen more than once: records, distinct records, content versions, ingest span."""
    lineage = {"car_id", "source_file", "ingested_at"}
    content = [c for c in raw.columns if c not in lineage]
    # A digest stands for the content, so whole records aren't shuffled.
    return (raw.select("order_id", "car_id", "ingested_at", F.md5(F.to_json(F.struct(*content))).alias("content"))
            .groupBy("order_id")
            .agg(rows_count().alias("records"), F.count_distinct("car_id").alias("distinct_records"),
                 F.count_distinct("content").alias("versions"), F.min("ingested_at").alias("first_ingested"),
                 F.max("ingested_at").alias("last_ingested"))
            .filter(F.col("records") > 1))


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that arrived more than once: plain re-deliveries versus corrections."""
    return duplicate_order_report_of(read_raw(spark, data_dir))


_CONTENT_COLUMNS_SQL = ", ".join(c for c in __import__("starforge.schemas", fromlist=["RAW_COLUMNS"]).RAW_COLUMNS
                                 if c not in ("car_id", "source_file", "ingested_at"))
DUPLICATE_ORDER_REPORT_SQL = f"""
WITH stats AS (
  SELECT order_id, count(*) AS records, count(DISTINCT car_id) AS distinct_records,
    min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
  FROM car_sales_raw GROUP BY order_id HAVING count(*) > 1),
versions AS (
  SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT {_CONTENT_COLUMNS_SQL} FROM car_sales_raw)
  GROUP BY order_id)
SELECT s.order_id, records, distinct_records, versions, first_ingested, last_ingested
FROM stats s LEFT JOIN versions v ON s.order_id IS NOT DISTINCT FROM v.order_id"""


def mean_mileage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor of the mean known mileage per model over price-valid sales."""
    valid, _ = validate(read_raw(spark, data_dir))
    return group_floor_mean(valid, "mileage", ["model"], "avg_mileage").select(
        "model", F.col("avg_mileage").cast("bigint"))


MEAN_MILEAGE_BY_MODEL_SQL = """
SELECT model, CAST(floor(avg(mileage)) AS BIGINT) AS avg_mileage FROM car_sales_raw
WHERE price >= 0 AND mileage IS NOT NULL GROUP BY model"""


def dedupe_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct raw row (NULL equals NULL)."""
    return read_raw(spark, data_dir).distinct()


DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM car_sales_raw"


def distinct_car_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct (make, model, engine, mileage, fuel, price) tuples in raw sales."""
    return distinct_count(read_raw(spark, data_dir),
                          ["make", "model", "engine_type", "mileage", "fuel_type", "price"])


DISTINCT_CAR_CONFIGURATIONS_SQL = """
SELECT count(*) AS configurations FROM (SELECT DISTINCT make, model, engine_type, mileage, fuel_type, price
FROM car_sales_raw)"""


def align_to_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded customers conformed to the stored customer-dimension schema."""
    return align_to_schema(spark.read.parquet(f"{data_dir}/loaded_customers.parquet"), DIM_CUSTOMER_SCHEMA)


ALIGN_TO_SCHEMA_SQL = """
SELECT customer_id, customer_name, customer_age, customer_email, customer_phone, customer_address,
  CAST(NULL AS BIGINT) AS gender_id, CAST(NULL AS BIGINT) AS marital_status_id FROM loaded_customers"""


def preview_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 transformed rows by (order_id, car_id)."""
    return preview_rows(transformed_sales(spark, data_dir), ["order_id", "car_id"], 20)


PREVIEW_ROWS_SQL = with_transformed("SELECT * FROM transformed ORDER BY order_id, car_id LIMIT 20")


def derive_email_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conventional e-mail address of each distinct customer name."""
    names = read_raw(spark, data_dir).select("customer_name").filter(F.col("customer_name").isNotNull()).distinct()
    return names.select("customer_name", C.derive_email("customer_name").alias("derived_email"))


def approx_distinct_customers_by_showroom_of(transformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct phones per showroom by HyperLogLog++: fixed memory per group."""
    return (transformed.filter(F.col("customer_phone").isNotNull()).groupBy("showroom_name")
            .agg(F.approx_count_distinct("customer_phone", rsd).cast("double").alias("customers_estimate"),
                 rows_count().alias("rows")))


def approx_distinct_customers_by_showroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per showroom, in small memory per group."""
    return approx_distinct_customers_by_showroom_of(transformed_sales(spark, data_dir, mileage=False))


def approx_discount_quantiles_by_model_of(transformed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of discounted price per model (rank error 1/accuracy)."""
    q = F.percentile_approx("discounted_price", [0.1, 0.5, 0.9], accuracy)
    return (transformed.filter(F.col("discounted_price") > 0).groupBy("model")
            .agg(rows_count().alias("rows"), q.alias("_q"))
            .select("model", "rows", *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p10", "p50", "p90"])]))


def approx_discount_quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate discounted-price percentiles per model."""
    return approx_discount_quantiles_by_model_of(transformed_sales(spark, data_dir, mileage=False))


def approx_distinct_customers_by_month_of(transformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (transformed.filter(F.col("customer_phone").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(C.month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_phone", rsd).cast("double").alias("customers_estimate"),
                 F.count_distinct("order_id").alias("orders")))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month, with exact order counts."""
    return approx_distinct_customers_by_month_of(transformed_sales(spark, data_dir, mileage=False))


def commission_by_rep_month_of(transformed: DataFrame) -> DataFrame:
    """Commission earned per rep and order month on completed orders.

    The sale value is the discounted price when one was recorded, else the
    list price; the commission is the recorded rate times that value. Only an
    order's latest record counts, so re-deliveries and corrections aren't paid twice.
    """
    value = F.when(F.col("discounted_price") > 0, F.col("discounted_price")).otherwise(
        F.col("price").cast(MONEY))
    records = transformed.select(
        C.month_start("order_date").alias("month"), "sales_rep_name", "sales_rep_phone", "order_id", "car_id",
        "ingested_at", "order_status", value.alias("value"), F.col("commission_obtained").alias("rate"))
    rows = latest_per_key(records, "order_id", ["ingested_at", "car_id"]) \
        .filter((F.col("order_status") == "Completed") & F.col("sales_rep_name").isNotNull())
    return (rows.groupBy("month", "sales_rep_name", "sales_rep_phone")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("value").cast("decimal(20,2)").alias("sales_value"),
                 F.sum(F.col("value") * F.col("rate")).cast("decimal(20,2)").alias("commission")))


def commission_by_rep_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission earned per sales rep and month on completed orders."""
    return commission_by_rep_month_of(transformed_sales(spark, data_dir, mileage=False))


COMMISSION_BY_REP_MONTH_SQL = with_transformed("""
, rows AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
    sales_rep_name, sales_rep_phone, order_id, car_id,
    CASE WHEN discounted_price > 0 THEN discounted_price ELSE CAST(price AS DECIMAL(10,2)) END AS value,
    commission_obtained AS rate
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, car_id DESC) AS place
    FROM transformed) WHERE place = 1 AND order_status = 'Completed' AND sales_rep_name IS NOT NULL)
SELECT month, sales_rep_name, sales_rep_phone, count(DISTINCT order_id) AS orders,
  CAST(sum(value) AS DECIMAL(20,2)) AS sales_value, CAST(sum(value * rate) AS DECIMAL(20,2)) AS commission
FROM rows GROUP BY ALL""")


# One Unicode white-space character, as an RE2 class (the characters Java's (?U)\s matches).
_WS_CLASS_RE2 = _BLANK_RE2[:-1]
DERIVE_EMAIL_SQL = f"""
WITH names AS (SELECT DISTINCT customer_name FROM car_sales_raw WHERE customer_name IS NOT NULL),
parts AS (SELECT customer_name,
  regexp_replace(customer_name, '^{_WS_CLASS_RE2}+|{_WS_CLASS_RE2}+$', '', 'g') AS trimmed FROM names)
SELECT customer_name, CASE WHEN length(trimmed) > 0
    AND len(regexp_split_to_array(trimmed, '{_WS_CLASS_RE2}+')) >= 2
  THEN lower(regexp_split_to_array(trimmed, '{_WS_CLASS_RE2}+')[1] || '.'
    || regexp_split_to_array(trimmed, '{_WS_CLASS_RE2}+')[2] || '@example.com') END AS derived_email
FROM parts"""
