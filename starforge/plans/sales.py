"""The sales stages: price validation, cleaning and transformation.

``validate``, ``clean`` and ``transform`` are pure DataFrame -> DataFrame steps;
``*_stage`` functions add the writes and audit rows a warehouse run needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.functions import columns as C
from starforge.operators.audit import AuditLog
from starforge.operators.cleaning import fill_defaults, group_floor_mean, impute_group_mean, replace_values, split_by_rule
from starforge.operators.sizing import Sized, sized
from starforge.schemas import (DROPPED_AT_VALIDATION, MONEY_COLUMNS, RAW_FIELDS, RENAMES, TRANSFORMED_COLUMNS, VALID_COLUMNS,
                               struct_of)
from starforge.session import new_run_folder
from starforge.sources.store import LOAD, TableStore


def price_rule():
    """A price is valid when present and not negative; zero is valid."""
    return F.col("price") >= 0


# Defaults for missing values, and the colour sentinel that marks a custom paint.
CLEAN_DEFAULTS = {"color": "N/A", "commission_obtained": 0, "customer_age": 25}
COLOR_SENTINEL = {"N/A": "Custom"}


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/car_sales_raw.parquet")


def validate(raw: DataFrame, keep_unknown: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split on price: NULL or negative prices are quarantined, zero is valid.

    Both outputs drop the experience years and the order amount. The kept side
    is the bare ``price >= 0`` filter, which reaches the Parquet scan.
    """
    kept, rejected = split_by_rule(raw, price_rule(), keep_unknown=keep_unknown)
    return kept.drop(*DROPPED_AT_VALIDATION), rejected.drop(*DROPPED_AT_VALIDATION)


def mileage_means(valid: DataFrame) -> Sized:
    """The mean mileage of each model, as cleaning fills it in."""
    return sized(group_floor_mean(valid, "mileage", ["model"], "_fill"))


def clean(valid: DataFrame, dedupe: bool = False, mileage: bool = True, means: Sized | None = None) -> DataFrame:
    """Repair price-valid rows: money as decimals, defaults, warranty years,
    mileage from the model's mean, then status and payment inference.

    ``dedupe`` first keeps one copy of each whole row. Without ``mileage`` the
    column is left out, which saves the scan for the means; ``means`` gives those of other rows.
    """
    df = (valid.distinct() if dedupe else valid).withColumns({c: C.money(c) for c in MONEY_COLUMNS})
    df = df.withColumn("warranty_period", C.parse_quantity("warranty_period"))
    df = impute_group_mean(df, "mileage", ["model"], means) if mileage else df.drop("mileage")
    df = fill_defaults(df, CLEAN_DEFAULTS)
    df = df.withColumn("order_status", C.inferred_order_status())
    df = df.withColumn("payment_method", C.inferred_payment_method())
    df = replace_values(df, "color", COLOR_SENTINEL)
    return df.select(*[c for c in VALID_COLUMNS if c in df.columns])


def transform(cleaned: DataFrame) -> DataFrame:
    """Add the discount amount and warranty expiry; rename delivery, gender and marital columns."""
    df = cleaned.withColumn("profit_margin", C.profit_margin())
    df = df.withColumnsRenamed(RENAMES)
    df = df.withColumn("warranty_expiration_date",
                       C.add_years("expected_delivery_date", "warranty_period"))
    return df.select(*[c for c in TRANSFORMED_COLUMNS if c in df.columns])


def transformed_sales(spark: SparkSession, data_dir: str, mileage: bool = True) -> DataFrame:
    """Raw sales to transformed sales, as one plan; without ``mileage`` for jobs that don't read it."""
    valid, _ = validate(read_raw(spark, data_dir))
    return transform(clean(valid, mileage=mileage))


# ---- stages with writes and audit rows ------------------------------------------------

# Headed CSV that reads back unchanged: quoted fields may span lines, white space and microseconds
# are kept, and NULL is told from empty text.
REJECT_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                      "nullValue": r"\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                      "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def validation_stage(raw: DataFrame, store: TableStore, audit: AuditLog, input_rows: int | None = None) -> DataFrame:
    """Write the rejects as headed CSV (always, so none linger) and log kept and rejected.

    The kept count is the input count less the rejected count (valid plus
    invalid rows equal the input), so the kept rows are not scanned twice.
    """
    kept, rejected = validate(raw)
    with audit.stage("Price Validation", store.folder) as st:
        total = raw.count() if input_rows is None else input_rows
        n_rejected = store.write("rejects", rejected, fmt="csv", **REJECT_CSV_OPTIONS)
        st.records = total - n_rejected
        st.remarks = f"kept={st.records} rejected={n_rejected}"
    return kept


def cleaning_stage(valid: DataFrame, store: TableStore, audit: AuditLog, dedupe: bool = False) -> DataFrame:
    """Write the cleaned table and log its rows."""
    with audit.stage("Data Cleaning", store.folder) as st:
        st.records = store.write("cleaned", clean(valid, dedupe))
    return store.read("cleaned")


def transformation_stage(cleaned: DataFrame, store: TableStore, audit: AuditLog) -> DataFrame:
    """Write the transformed table and log its rows."""
    with audit.stage("Data Transformation", store.folder) as st:
        st.records = store.write("transformed", transform(cleaned))
    return store.read("transformed")


def reject_loads(store: TableStore) -> DataFrame:
    """The quarantined rows with the load that stored them."""
    schema = struct_of([f for f in RAW_FIELDS if f[0] not in DROPPED_AT_VALIDATION])
    return store.read_loads("rejects", fmt="csv", schema=schema, **REJECT_CSV_OPTIONS)


def read_rejects(store: TableStore) -> DataFrame:
    return reject_loads(store).drop(LOAD)


# ---- reference SQL (DuckDB dialect) used by the tests ------------------------------------

# Transformed sales computed directly from car_sales_raw in one SQL statement.
TRANSFORMED_SALES_SQL = """
WITH valid AS (
  SELECT * EXCLUDE (sales_rep_experience_years, order_amount) FROM car_sales_raw WHERE price >= 0
), means AS (
  SELECT model, CAST(floor(avg(mileage)) AS INTEGER) AS fill_mileage
  FROM valid WHERE mileage IS NOT NULL GROUP BY model
), cleaned AS (
  SELECT v.car_id, v.make, v.model, v.year,
    CASE WHEN v.color IS NULL OR v.color = 'N/A' THEN 'Custom' ELSE v.color END AS color,
    v.price, CAST(v.discounted_price AS DECIMAL(10,2)) AS discounted_price, v.vin, v.engine_type,
    coalesce(v.mileage, m.fill_mileage) AS mileage, v.fuel_type, v.order_id, v.order_date,
    v.delivery_date, v.showroom_name, v.showroom_address, v.showroom_pincode, v.showroom_phone,
    v.sales_rep_name, v.sales_rep_phone, v.sales_rep_email,
    coalesce(CAST(v.commission_obtained AS DECIMAL(10,2)), 0) AS commission_obtained,
    v.sales_rep_department, v.customer_name, coalesce(v.customer_age, 25) AS customer_age,
    v.customer_email, v.customer_phone, v.customer_address, v.customer_gender,
    v.customer_marital_status,
    coalesce(v.order_status, CASE WHEN v.payment_method IS NOT NULL THEN 'Completed' ELSE 'Cancelled' END)
      AS order_status,
    v.payment_method AS payment_in,
    CASE WHEN regexp_full_match(replace(coalesce(v.warranty_period, '0'), ' years', ''), '[+-]?[0-9]+')
         THEN TRY_CAST(replace(coalesce(v.warranty_period, '0'), ' years', '') AS INTEGER) END
      AS warranty_period,
    v.source_file, v.ingested_at
  FROM valid v LEFT JOIN means m ON v.model = m.model
)
SELECT car_id, make, model, year, color, price, discounted_price, vin, engine_type, mileage,
  fuel_type, order_id, order_date, delivery_date AS expected_delivery_date, showroom_name,
  showroom_address, showroom_pincode, showroom_phone, sales_rep_name, sales_rep_phone,
  sales_rep_email, commission_obtained, sales_rep_department, customer_name, customer_age,
  customer_email, customer_phone, customer_address, customer_gender AS gender,
  customer_marital_status AS marital_status, order_status,
  coalesce(payment_in, CASE order_status WHEN 'Cancelled' THEN 'Not Required'
    WHEN 'Completed' THEN 'Unknown' WHEN 'Pending' THEN 'Not Initiated' END) AS payment_method,
  warranty_period, source_file, ingested_at,
  CAST(CASE WHEN discounted_price = 0 THEN 0 ELSE price - discounted_price END AS DECIMAL(10,2))
    AS profit_margin,
  CAST(delivery_date + to_years(warranty_period) AS DATE) AS warranty_expiration_date
FROM cleaned
"""


def with_transformed(sql: str) -> str:
    """Prefix a query over ``transformed`` with the transformed-sales CTE."""
    return f"WITH transformed AS ({TRANSFORMED_SALES_SQL})\n{sql}"


def stage_store(spark: SparkSession, purpose: str) -> tuple[TableStore, AuditLog]:
    store = TableStore(spark, new_run_folder(spark, purpose)).new_build()
    return store, AuditLog(spark, f"{store.root}/process_log")


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-valid raw rows; rejects are written as CSV and the outcome is audited."""
    return validation_stage(read_raw(spark, data_dir), *stage_store(spark, "price-validation"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales, written and audited."""
    return cleaning_stage(validate(read_raw(spark, data_dir))[0], *stage_store(spark, "clean-sales"))


def clean_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales with each record once, however often it was delivered; written and audited."""
    return cleaning_stage(validate(read_raw(spark, data_dir))[0], *stage_store(spark, "clean-distinct-sales"), dedupe=True)


def transform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed sales, written and audited."""
    return transformation_stage(clean(validate(read_raw(spark, data_dir))[0]), *stage_store(spark, "transform-sales"))


VALIDATE_PRICES_SQL = "SELECT * EXCLUDE (sales_rep_experience_years, order_amount) FROM car_sales_raw WHERE price >= 0"
CLEAN_SALES_SQL = with_transformed("""
SELECT car_id, make, model, year, color, price, discounted_price, vin, engine_type, mileage, fuel_type, order_id,
  order_date, expected_delivery_date AS delivery_date, showroom_name, showroom_address, showroom_pincode,
  showroom_phone, sales_rep_name, sales_rep_phone, sales_rep_email, commission_obtained, sales_rep_department,
  customer_name, customer_age, customer_email, customer_phone, customer_address, gender AS customer_gender,
  marital_status AS customer_marital_status, order_status, payment_method, warranty_period, source_file, ingested_at
FROM transformed""")
TRANSFORM_SALES_SQL = with_transformed("SELECT * FROM transformed")
