"""Tables for reporting: the flattened warehouse and the history of each customer's details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.plans import warehouse as W
from starforge.plans.build import run_build
from starforge.plans.incremental import stored_dimensions
from starforge.plans.sales import clean, read_raw, validate, with_transformed
from starforge.session import new_run_folder
from starforge.sources.store import TableStore

MART_COLUMNS = [
    "order_id", "vin", "order_date", "expected_delivery_date", "discounted_price", "profit_margin",
    "commission_obtained", "warranty_period", "warranty_expiration_date", "make", "model", "engine_type", "mileage",
    "fuel_type", "price", "color", "showroom_name", "showroom_address", "showroom_pincode", "showroom_phone",
    "sales_rep_name", "sales_rep_phone", "sales_rep_email", "department_name", "customer_name", "customer_age",
    "customer_email", "customer_phone", "customer_address", "gender", "marital_status", "order_status",
    "payment_method"]
CUSTOMER_DETAILS = ["customer_name", "customer_email", "customer_address", "gender", "marital_status"]


def flatten_warehouse(store: TableStore) -> DataFrame:
    """One row per stored fact row with every key resolved to its member's values."""
    out = store.read("fact_orders")
    dimensions = stored_dimensions(store)
    for name in W.FACT_DIMENSIONS:
        members, spec = dimensions[name].keyed, dimensions[name].spec
        known = members.for_join().withColumnRenamed(spec.key, "_member")
        out = out.join(known, F.col(spec.key) == F.col("_member"), "left").drop("_member", spec.key)
    return out.withColumnRenamed("sales_rep_department", "department_name").select(*MART_COLUMNS)


def _stored(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    store.write(table, df)
    return store.read(table)


def warehouse_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then write and return its flattened sales table."""
    root = new_run_folder(spark, "sales-mart")
    run_build(spark, read_raw(spark, data_dir), root, f"{root}/published")
    store = TableStore(spark, f"{root}/warehouse")
    return _stored(store, "sales_mart", flatten_warehouse(store))


def customer_history(loaded: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Versions of each customer's details with the time in which they held.

    A customer is a phone. Sales and loaded members are observations; of those at
    one moment a sale counts before a member, then the greater id. A version ends
    where the next observation with other details begins.
    """
    sales = cleaned.withColumnsRenamed({"customer_gender": "gender", "customer_marital_status": "marital_status"}) \
        .select("customer_phone", *CUSTOMER_DETAILS, F.col("ingested_at").alias("at"), F.lit(1).alias("sale"),
                F.col("car_id").alias("id"))
    members = loaded.select("customer_phone", *CUSTOMER_DETAILS, F.col("loaded_at").alias("at"), F.lit(0).alias("sale"),
                            F.col("customer_id").alias("id"))
    seen = sales.unionByName(members).filter("customer_phone is not null").groupBy("customer_phone", "at") \
        .agg(F.max_by(F.struct(*CUSTOMER_DETAILS), F.struct("sale", "id")).alias("details"))
    in_time = Window.partitionBy("customer_phone").orderBy("at")
    changed = ~F.col("details").eqNullSafe(F.lag("details").over(in_time))
    return seen.withColumn("changed", changed).filter("changed") \
        .withColumn("valid_to", F.lead("at").over(in_time)) \
        .select("customer_phone", "details.*", F.col("at").alias("valid_from"), "valid_to",
                F.col("valid_to").isNull().alias("is_current"))


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each customer's details."""
    cleaned = clean(validate(read_raw(spark, data_dir))[0], mileage=False)
    history = customer_history(spark.read.parquet(f"{data_dir}/loaded_customers.parquet"), cleaned)
    return _stored(TableStore(spark, new_run_folder(spark, "customer-history")).new_build(), "customer_history", history)


WAREHOUSE_SALES_MART_SQL = with_transformed("SELECT " + ", ".join(
    {"department_name": "sales_rep_department AS department_name",
     "warranty_period": "CAST(warranty_period AS VARCHAR) AS warranty_period"}.get(c, c) for c in MART_COLUMNS)
    + " FROM transformed")

CUSTOMER_DIMENSION_HISTORY_SQL = with_transformed("""
, seen AS (
  SELECT customer_phone, customer_name, customer_email, customer_address, gender, marital_status, ingested_at AS seen_at,
    1 AS sale, car_id AS id FROM transformed
  UNION ALL SELECT customer_phone, customer_name, customer_email, customer_address, gender, marital_status, loaded_at,
    0, customer_id FROM loaded_customers),
moments AS (
  SELECT *, {'n': customer_name, 'e': customer_email, 'a': customer_address, 'g': gender, 'm': marital_status} AS details
  FROM seen WHERE customer_phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_phone, seen_at ORDER BY sale DESC, id DESC) = 1),
versions AS (
  SELECT * FROM moments WINDOW w AS (PARTITION BY customer_phone ORDER BY seen_at)
  QUALIFY row_number() OVER w = 1 OR details IS DISTINCT FROM lag(details) OVER w)
SELECT customer_phone, customer_name, customer_email, customer_address, gender, marital_status, seen_at AS valid_from,
  lead(seen_at) OVER w AS valid_to, lead(seen_at) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY customer_phone ORDER BY seen_at)""")
