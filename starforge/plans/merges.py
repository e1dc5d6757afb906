"""Merges into keyed tables: latest order versions, the customer dimension, and
customer entities resolved across sales and the loaded dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.functions.columns import normalize_text
from starforge.operators.graph import connected_components
from starforge.operators.merge import latest_per_key, merge_into, read_merged, upsert_members
from starforge.operators.sizing import materialize
from starforge.plans.sales import clean, read_raw, validate
from starforge.session import new_run_folder
from starforge.sources.store import TableStore

ORDER_VERSION = ["ingested_at", "car_id"]


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracts into an orders table, where the record landed last (then the greatest car_id) stays."""
    table = f"{new_run_folder(spark, 'orders')}/orders"
    merge_into(table, read_raw(spark, data_dir), "order_id", ORDER_VERSION)
    return read_merged(spark, table)


UPSERT_LATEST_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
  ORDER BY ingested_at DESC, car_id DESC) AS rn FROM car_sales_raw) WHERE rn = 1"""

# Customer attributes of a sale and the member columns they update.
CUSTOMER_ATTRIBUTES = {
    "customer_name": "customer_name", "customer_age": "customer_age", "customer_email": "customer_email",
    "customer_address": "customer_address", "customer_gender": "gender",
    "customer_marital_status": "marital_status",
}


def merge_customers(loaded: DataFrame, cleaned: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Upsert each phone's latest cleaned sale into the loaded customer dimension."""
    sales = cleaned.filter(F.col("customer_phone").isNotNull()).select(
        "customer_phone", *CUSTOMER_ATTRIBUTES, *ORDER_VERSION)
    latest = materialize(latest_per_key(sales, "customer_phone", ORDER_VERSION).drop(*ORDER_VERSION))
    return upsert_members(loaded, latest, "customer_phone", "customer_id", CUSTOMER_ATTRIBUTES,
                          "loaded_at", run_time)


def merge_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from cleaned sales into the loaded dimension, rewritten atomically."""
    loaded = spark.read.parquet(f"{data_dir}/loaded_customers.parquet")
    valid, _ = validate(read_raw(spark, data_dir))
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    merged = merge_customers(loaded, clean(valid, mileage=False), run_time)
    store = TableStore(spark, new_run_folder(spark, "customer-dimension")).new_build()
    store.write("dim_customer", merged)
    store.publish()
    return store.read("dim_customer")


def customer_entities_of(sales: DataFrame, loaded: DataFrame) -> DataFrame:
    """Phones grouped into entities linked by equal normalised name and address."""
    cols = ["customer_phone", "customer_name", "customer_address"]
    records = sales.select(*cols).unionByName(loaded.select(*cols))
    nodes = records.filter(F.col("customer_phone").isNotNull()).select("customer_phone")
    memberships = (records.select("customer_phone", normalize_text("customer_name").alias("_name"),
                                  normalize_text("customer_address").alias("_address"))
                   .filter(F.col("customer_phone").isNotNull() & F.col("_name").isNotNull()
                           & F.col("_address").isNotNull()))
    comp = connected_components(nodes, memberships, "customer_phone", ["_name", "_address"])
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return comp.join(sizes, "component").select("customer_phone", F.col("component").alias("entity"),
                                                "entity_size")


def customer_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer phones grouped into entities across sales and the loaded dimension."""
    return customer_entities_of(read_raw(spark, data_dir),
                                spark.read.parquet(f"{data_dir}/loaded_customers.parquet"))


def _normalized_sql(col: str) -> str:
    from starforge.plans.reports import _WS_CLASS_RE2
    return f"lower(trim(regexp_replace({col}, '{_WS_CLASS_RE2}+', ' ', 'g')))"


# Entities by brute-force transitive closure over linked phone pairs (DuckDB SQL, for tests).
CUSTOMER_ENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE recs AS (
  SELECT customer_phone AS p, {_normalized_sql("customer_name")} AS n, {_normalized_sql("customer_address")} AS a
  FROM car_sales_raw
  UNION ALL
  SELECT customer_phone, {_normalized_sql("customer_name")}, {_normalized_sql("customer_address")}
  FROM loaded_customers),
nodes AS (SELECT DISTINCT p FROM recs WHERE p IS NOT NULL),
memb AS (SELECT DISTINCT p, n, a FROM recs WHERE p IS NOT NULL AND n IS NOT NULL AND a IS NOT NULL),
links AS (SELECT DISTINCT m1.p AS x, m2.p AS y FROM memb m1 JOIN memb m2 ON m1.n = m2.n AND m1.a = m2.a),
reach(x, y) AS (SELECT p, p FROM nodes UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x)
SELECT x AS customer_phone, min(y) AS entity, count(DISTINCT y) AS entity_size FROM reach GROUP BY x"""
