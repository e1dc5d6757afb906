"""Schemas of the car-sales extract, its stages and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 35 columns of a sales extract, in file order. CSV fields bind by position.
EXTRACT_FIELDS = [
    ("car_id", T.LongType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("year", T.DateType()),
    ("color", T.StringType()),
    ("price", T.IntegerType()),
    ("discounted_price", T.FloatType()),
    ("vin", T.StringType()),
    ("engine_type", T.StringType()),
    ("mileage", T.IntegerType()),
    ("fuel_type", T.StringType()),
    ("order_id", T.LongType()),
    ("order_date", T.DateType()),
    ("delivery_date", T.DateType()),
    ("showroom_name", T.StringType()),
    ("showroom_address", T.StringType()),
    ("showroom_pincode", T.IntegerType()),
    ("showroom_phone", T.StringType()),
    ("sales_rep_name", T.StringType()),
    ("sales_rep_phone", T.StringType()),
    ("sales_rep_email", T.StringType()),
    ("commission_obtained", T.FloatType()),
    ("sales_rep_department", T.StringType()),
    ("sales_rep_experience_years", T.IntegerType()),
    ("customer_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_phone", T.StringType()),
    ("customer_address", T.StringType()),
    ("customer_gender", T.StringType()),
    ("customer_marital_status", T.StringType()),
    ("order_amount", T.IntegerType()),
    ("order_status", T.StringType()),
    ("payment_method", T.StringType()),
    ("warranty_period", T.StringType()),
]
EXTRACT_COLUMNS = [name for name, _ in EXTRACT_FIELDS]

# Lineage columns the landing process adds to every raw record.
LINEAGE_FIELDS = [("source_file", T.StringType()), ("ingested_at", T.TimestampNTZType())]

RAW_FIELDS = EXTRACT_FIELDS + LINEAGE_FIELDS
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTRACT_SCHEMA = struct_of(EXTRACT_FIELDS)
RAW_SCHEMA = struct_of(RAW_FIELDS)

# Columns the price check drops: a per-row draw and a copy of price.
DROPPED_AT_VALIDATION = ["sales_rep_experience_years", "order_amount"]
VALID_COLUMNS = [c for c in RAW_COLUMNS if c not in DROPPED_AT_VALIDATION]

MONEY = T.DecimalType(10, 2)
MONEY_COLUMNS = ["discounted_price", "commission_obtained"]

RENAMES = {
    "delivery_date": "expected_delivery_date",
    "customer_gender": "gender",
    "customer_marital_status": "marital_status",
}
TRANSFORMED_COLUMNS = [RENAMES.get(c, c) for c in VALID_COLUMNS] + [
    "profit_margin", "warranty_expiration_date"]

FACT_COLUMNS = [
    "order_id", "car_id", "customer_id", "order_status_id", "sales_rep_id",
    "payment_method_id", "showroom_id", "discounted_price", "order_date",
    "expected_delivery_date", "commission_obtained", "warranty_period",
    "warranty_expiration_date", "profit_margin", "vin",
]

# Target schema of the stored customer dimension.
DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_age", T.IntegerType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("customer_phone", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("gender_id", T.LongType()),
    T.StructField("marital_status_id", T.LongType()),
])

# Stage names of the audit log, in the order a warehouse run executes them.
STAGES = [
    "Data Reading", "Price Validation", "Data Cleaning", "Data Transformation",
    "Dimension Creation", "Custom Dimension Creation", "Fact Creation", "S3 Upload",
]
