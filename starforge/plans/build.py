"""Warehouse jobs: dimension and fact loads, integrity checks and the whole build.

A build writes its tables to a folder of its own under a shared root, checks keys,
references and column constraints, and only then publishes them, so a failed or
rejected build never replaces what readers see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from starforge.operators.audit import AuditLog
from starforge.operators.quality import check_column_constraints, check_foreign_keys, check_primary_keys
from starforge.plans import warehouse as W
from starforge.plans.auditlog import resume_failed_run_of
from starforge.plans.sales import (clean, cleaning_stage, read_raw, transformation_stage, transformed_sales,
                                   validate, validation_stage)
from starforge.schemas import STAGES
from starforge.session import new_run_folder
from starforge.sources.files import publish_dataset
from starforge.sources.store import TableStore


class IntegrityError(RuntimeError):
    """Raised when a built warehouse breaks a key or reference constraint."""


# ---- single dimensions -------------------------------------------------------------------

def _simple(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return W.build_simple_dimensions(transformed_sales(spark, data_dir, mileage=False), [name])[name].stored()


def dim_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct colours of transformed sales with dense keys in code-point order."""
    return _simple(spark, data_dir, "dim_color")


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment methods (inferred ones included) with dense keys."""
    return _simple(spark, data_dir, "dim_payment_method")


def dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order statuses with dense keys."""
    return _simple(spark, data_dir, "dim_order_status")


def dim_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genders with dense keys."""
    return _simple(spark, data_dir, "dim_gender")


def dim_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct marital statuses with dense keys."""
    return _simple(spark, data_dir, "dim_marital_status")


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department names, exactly as written, with dense keys."""
    return _simple(spark, data_dir, "dim_department")


def dim_showroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct showroom tuples (not wholly NULL) with dense keys."""
    return _simple(spark, data_dir, "dim_showroom")


def _snowflaked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    parents = [W.SPECS[d] for _, d, _ in W.SPECS[name].lookups]
    dims = W.build_dimensions(transformed_sales(spark, data_dir, mileage=name == "dim_car"), parents + [W.SPECS[name]])
    return dims[name].stored()


def dim_sales_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sales reps with their department's key."""
    return _snowflaked(spark, data_dir, "dim_sales_rep")


def dim_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct car configurations with their colour's key."""
    return _snowflaked(spark, data_dir, "dim_car")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with gender and marital-status keys."""
    return _snowflaked(spark, data_dir, "dim_customer")


# ---- the warehouse as plans ------------------------------------------------------------------

def build_dimensions(transformed: DataFrame) -> dict[str, W.Dimension]:
    return W.build_all_dimensions(transformed)


def warehouse_tables(transformed: DataFrame) -> dict[str, DataFrame]:
    """The ten dimensions and the fact, as plans; each check scans the fact once."""
    dims = build_dimensions(transformed)
    return W.fact_lookup_tables(dims, W.build_fact(transformed, dims))


def simple_members(dims: dict[str, W.Dimension]) -> DataFrame:
    parts = []
    for spec in W.SIMPLE_DIMENSIONS:
        member = spec.natural[0]
        parts.append(dims[spec.name].keyed.df.select(
            F.lit(spec.name).alias("dimension"), F.col(spec.key).alias("member_id"),
            F.col(member).cast("string").alias("member")))
    return reduce(DataFrame.unionByName, parts)


def snowflaked_summary(dims: dict[str, W.Dimension]) -> DataFrame:
    parts = []
    for spec in W.SNOWFLAKED_DIMENSIONS:
        keys = [k for _, _, k in spec.lookups]
        missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        parts.append(dims[spec.name].stored().agg(
            F.count(F.lit(1)).alias("members"), F.count_if(missing).alias("missing_lookups"))
            .select(F.lit(spec.name).alias("dimension"), "members", "missing_lookups"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return check_foreign_keys(tables, W.RELATIONSHIPS)


def column_constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    return check_column_constraints(tables, W.NOT_NULL, W.MAX_LENGTH, W.DEFAULT_MAX_LENGTH)


def warehouse_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    checks = [(name, df, [W.SPECS[name].key]) for name, df in tables.items() if name in W.SPECS]
    return check_primary_keys(checks)


# ---- the whole build --------------------------------------------------------------------------

def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, reference and column-constraint violations of a warehouse in one result.

    Rows: kind (``primary_key``, ``foreign_key`` or ``column``), table_name,
    column_name, detail and violations; only violations appear. Key violations
    are summarised per table, so the result is bounded by the number of
    constraints and safe to collect.
    """
    keys = (warehouse_key_report(tables).groupBy("table_name", "key_columns")
            .agg(F.count(F.lit(1)).alias("values"), F.sum("occurrences").alias("violations"))
            .select(F.lit("primary_key").alias("kind"), "table_name", F.col("key_columns").alias("column_name"),
                    F.format_string("%d repeated or NULL key values", "values").alias("detail"),
                    F.col("violations").cast("bigint").alias("violations")))
    refs = foreign_key_report(tables).filter(F.col("orphans") > 0).select(
        F.lit("foreign_key").alias("kind"), F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"), F.col("parent_table").alias("detail"),
        F.col("orphans").alias("violations"))
    cols = column_constraint_report(tables).select(
        F.lit("column").alias("kind"), "table_name", "column_name", F.col("rule").alias("detail"), "violations")
    return keys.unionByName(refs).unionByName(cols)


def require_integrity(tables: dict[str, DataFrame]) -> list[Row]:
    """Raise if keys or references are broken; returns the broken column constraints."""
    problems = integrity_report(tables).collect()
    fatal = [r for r in problems if r["kind"] != "column"]
    if fatal:
        raise IntegrityError("; ".join(f"{r['kind']} {r['table_name']}.{r['column_name']} "
                                       f"{r['detail']}: {r['violations']}" for r in fatal))
    return problems


def restart_point(log: DataFrame, run_id: int) -> tuple[str, str]:
    """The folder of the build that a run worked on, and the stage at which a restart goes on.

    All runs that worked on the build count, so it makes no difference which of several restarts is named.
    """
    logged = log.filter((F.col("run_id") == run_id) & F.col("file_name").isNotNull()).select("file_name").first()
    if logged is None:
        raise ValueError(f"run {run_id} has logged no stage of a build")
    stages = log.filter(F.col("file_name") == logged["file_name"]).withColumn("run_id", F.lit(run_id))
    point = resume_failed_run_of(stages).first()
    if point is None:
        raise ValueError(f"the build of run {run_id} is complete")
    return logged["file_name"], point["resume_stage"]


def run_build(spark: SparkSession, raw: DataFrame, root: str, publish_to: str,
              audit: AuditLog | None = None, resume_run: int | None = None, lineage: list[str] | None = None) -> AuditLog:
    """Raw sales to rejects, ten dimensions, fact, publication and audit rows.

    Every stage logs Success with its row count, or Failed with the error, after
    which the build stops and raises. Readers see all tables of the build at once,
    and only after the primary-key and foreign-key checks pass.

    A restart passes the ``resume_run`` that failed (see ``resume_failed_run``): it
    goes on with that run's tables at the first stage that isn't complete, and logs
    under its own new run id. It can fail and be restarted in turn. The fact also keeps
    the ``lineage`` columns of the sales.
    """
    store = TableStore(spark, f"{root}/warehouse")
    audit = audit or AuditLog(spark, f"{root}/process_log")
    if resume_run is None:
        store, start_at = store.new_build(), 0
    else:
        folder, stage = restart_point(audit.read(), resume_run)
        store, start_at = TableStore(spark, store.root, folder.rpartition("/")[2]), STAGES.index(stage)

    def runs(stage: str) -> bool:
        return STAGES.index(stage) >= start_at

    input_rows = None
    if runs("Data Reading"):
        with audit.stage("Data Reading", store.folder) as st:
            st.records = input_rows = raw.count()
    kept = validation_stage(raw, store, audit, input_rows) if runs("Price Validation") else validate(raw)[0]
    if runs("Data Cleaning"):
        cleaned = cleaning_stage(kept, store, audit)
    elif runs("Data Transformation"):
        cleaned = store.read("cleaned")
    transformed = transformation_stage(cleaned, store, audit) if runs("Data Transformation") else store.read("transformed")
    dims: dict[str, W.Dimension] = {}
    for stage, specs in (("Dimension Creation", W.SIMPLE_DIMENSIONS),
                         ("Custom Dimension Creation", W.SNOWFLAKED_DIMENSIONS)):
        if runs(stage):
            with audit.stage(stage, store.folder) as st:
                made = W.build_dimensions(transformed, specs, dims)
                st.records = sum(store.write(n, d.stored()) for n, d in made.items())
                dims |= made
        elif runs("Fact Creation"):
            dims |= W.restored_dimensions({s.name: store.read(s.name) for s in specs}, dims)
    if runs("Fact Creation"):
        with audit.stage("Fact Creation", store.folder) as st:
            st.records = store.write("fact_orders", W.build_fact(transformed, dims, lineage))
            problems = require_integrity({n: store.read(n) for n in [*W.SPECS, "fact_orders"]})
            st.remarks = "column constraint violations: " + ("; ".join(
                f"{r['table_name']}.{r['column_name']} {r['detail']}={r['violations']}"
                for r in problems) if problems else "none")
            store.publish()
    with audit.stage("S3 Upload", store.folder) as st:
        _, st.records = publish_dataset(spark, store.path("transformed"), publish_to)
        st.remarks = f"published to {publish_to}"
    return audit


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build on the raw sales; returns this run's audit rows."""
    root = new_run_folder(spark, "warehouse-build")
    audit = run_build(spark, read_raw(spark, data_dir), root, f"{root}/published")
    return audit.outcomes().select("process_name", "status", "records_processed")


def _load_store(spark: SparkSession, purpose: str) -> tuple[TableStore, AuditLog]:
    store = TableStore(spark, new_run_folder(spark, purpose)).new_build()
    return store, AuditLog(spark, f"{store.root}/process_log")


def load_simple_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the seven simple dimensions; one row per member."""
    store, audit = _load_store(spark, "simple-dimensions")
    with audit.stage("Dimension Creation", store.folder) as st:
        dims = W.build_simple_dimensions(transformed_sales(spark, data_dir, mileage=False))
        st.records = sum(store.write(n, d.stored()) for n, d in dims.items())
        store.publish()
    return simple_members(dims)


def load_snowflaked_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the sales-rep, car and customer dimensions; one row per dimension."""
    store, audit = _load_store(spark, "snowflaked-dimensions")
    with audit.stage("Custom Dimension Creation", store.folder) as st:
        dims = W.build_all_dimensions(transformed_sales(spark, data_dir))
        snow = {s.name: dims[s.name] for s in W.SNOWFLAKED_DIMENSIONS}
        st.records = sum(store.write(n, d.stored()) for n, d in snow.items())
        store.publish()
    return snowflaked_summary(snow)


def load_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders fact by full refresh; returns the loaded rows."""
    store, audit = _load_store(spark, "fact-orders")
    transformed = transformed_sales(spark, data_dir)
    with audit.stage("Fact Creation", store.folder) as st:
        st.records = store.write("fact_orders", W.build_fact(transformed, build_dimensions(transformed)))
        store.publish()
    return store.read("fact_orders")


def check_foreign_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned keys across the ten warehouse relationships."""
    return foreign_key_report(warehouse_tables(transformed_sales(spark, data_dir)))


def check_column_constraints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse columns breaking NOT NULL or maximum-length constraints."""
    return column_constraint_report(warehouse_tables(transformed_sales(spark, data_dir)))


# Declared and natural keys of the input tables.
INPUT_KEYS = [
    ("car_sales_raw", ["car_id"]), ("car_sales_raw", ["order_id"]),
    ("loaded_customers", ["customer_id"]), ("loaded_customers", ["customer_phone"]),
    ("process_log", ["log_id"]), ("dim_details", ["table_name"]),
    ("dimension_dependencies", ["dimension_name", "dependent_table"]),
]


def check_primary_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that are NULL or repeated in the input tables."""
    return check_primary_keys([(t, spark.read.parquet(f"{data_dir}/{t}.parquet"), k) for t, k in INPUT_KEYS])


def _key_text_sql(cols: list[str]) -> str:
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


# Repeated or NULL key values of the input tables, in DuckDB SQL.
CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, key_value, count(*) AS occurrences FROM "
    f"(SELECT {_key_text_sql(k)} AS key_value FROM {t}) "
    f"GROUP BY key_value HAVING count(*) > 1 OR key_value IS NULL"
    for t, k in INPUT_KEYS)


def registry_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct table the fact-load registry names, loaded once, with its row count."""
    from starforge.sources.registry import resolve_registry
    tables = warehouse_tables(transformed_sales(spark, data_dir))
    return resolve_registry(spark.read.parquet(f"{data_dir}/dim_details.parquet"), tables)


def publish_transformed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transformed sales, then publish its Parquet files to a target location."""
    store, audit = _load_store(spark, "publication")
    transformation_stage(clean(validate(read_raw(spark, data_dir))[0]), store, audit)
    with audit.stage("S3 Upload", store.folder) as st:
        published, st.records = publish_dataset(spark, store.path("transformed"), f"{store.root}/dataset")
    return published


# ---- reference SQL (DuckDB dialect) used by the tests ------------------------------------

def _dense(key: str, cols: list[str], source: str, where: str = "") -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return (f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, {', '.join(cols)} "
            f"FROM (SELECT DISTINCT {', '.join(cols)} FROM {source} {where})")


def _simple_sql(key: str, source_col: str, name: str) -> str:
    from starforge.plans.sales import with_transformed
    return with_transformed(_dense(key, [name], f"(SELECT {source_col} AS {name} FROM transformed)",
                                   f"WHERE {name} IS NOT NULL"))


DIM_COLOR_SQL = _simple_sql("color_id", "color", "color")
DIM_PAYMENT_METHOD_SQL = _simple_sql("payment_method_id", "payment_method", "payment_method")
DIM_ORDER_STATUS_SQL = _simple_sql("order_status_id", "order_status", "order_status")
DIM_GENDER_SQL = _simple_sql("gender_id", "gender", "gender")
DIM_MARITAL_STATUS_SQL = _simple_sql("marital_status_id", "marital_status", "marital_status")
DIM_DEPARTMENT_SQL = _simple_sql("department_id", "sales_rep_department", "department_name")


def _with_dims(sql: str) -> str:
    from starforge.plans.sales import with_transformed
    parts = {
        "d_color": _dense("color_id", ["color"], "transformed", "WHERE color IS NOT NULL"),
        "d_gender": _dense("gender_id", ["gender"], "transformed", "WHERE gender IS NOT NULL"),
        "d_marital": _dense("marital_status_id", ["marital_status"], "transformed", "WHERE marital_status IS NOT NULL"),
        "d_department": _dense("department_id", ["sales_rep_department"], "transformed",
                               "WHERE sales_rep_department IS NOT NULL"),
    }
    ctes = "".join(f", {n} AS ({q})\n" for n, q in parts.items())
    return with_transformed(ctes + sql)


DIM_SHOWROOM_SQL = _with_dims(_dense(
    "showroom_id", ["showroom_name", "showroom_address", "showroom_pincode", "showroom_phone"], "transformed",
    "WHERE coalesce(showroom_name, showroom_address, CAST(showroom_pincode AS VARCHAR), showroom_phone) IS NOT NULL"))

DIM_SALES_REP_SQL = _with_dims("""
SELECT r.sales_rep_id, r.sales_rep_name, r.sales_rep_phone, r.sales_rep_email, d.department_id
FROM (""" + _dense("sales_rep_id", ["sales_rep_name", "sales_rep_phone", "sales_rep_email", "sales_rep_department"],
                   "transformed") + """) r
LEFT JOIN d_department d ON r.sales_rep_department = d.sales_rep_department""")

DIM_CAR_SQL = _with_dims("""
SELECT c.car_id, c.make, c.model, c.engine_type, c.mileage, c.fuel_type, c.price, d.color_id
FROM (""" + _dense("car_id", ["make", "model", "engine_type", "mileage", "fuel_type", "price", "color"],
                   "transformed") + """) c
LEFT JOIN d_color d ON c.color = d.color""")

DIM_CUSTOMER_SQL = _with_dims("""
SELECT c.customer_id, c.customer_name, c.customer_age, c.customer_email, c.customer_phone, c.customer_address,
  g.gender_id, m.marital_status_id
FROM (""" + _dense("customer_id", ["customer_name", "customer_age", "customer_email", "customer_phone",
                                   "customer_address", "gender", "marital_status"], "transformed") + """) c
LEFT JOIN d_gender g ON c.gender = g.gender LEFT JOIN d_marital m ON c.marital_status = m.marital_status""")


def _dims_ctes() -> str:
    """CTEs of all ten dimensions (natural columns kept) over ``transformed``."""
    ctes = {
        "d_color": _dense("color_id", ["color"], "transformed", "WHERE color IS NOT NULL"),
        "d_gender": _dense("gender_id", ["gender"], "transformed", "WHERE gender IS NOT NULL"),
        "d_marital": _dense("marital_status_id", ["marital_status"], "transformed", "WHERE marital_status IS NOT NULL"),
        "d_department": _dense("department_id", ["sales_rep_department"], "transformed",
                               "WHERE sales_rep_department IS NOT NULL"),
        "d_payment": _dense("payment_method_id", ["payment_method"], "transformed", "WHERE payment_method IS NOT NULL"),
        "d_status": _dense("order_status_id", ["order_status"], "transformed", "WHERE order_status IS NOT NULL"),
        "d_showroom": _dense("showroom_id", ["showroom_name", "showroom_address", "showroom_pincode", "showroom_phone"],
                             "transformed", "WHERE coalesce(showroom_name, showroom_address, "
                             "CAST(showroom_pincode AS VARCHAR), showroom_phone) IS NOT NULL"),
        "d_rep": _dense("sales_rep_id", ["sales_rep_name", "sales_rep_phone", "sales_rep_email", "sales_rep_department"],
                        "transformed"),
        "d_car": _dense("car_id", ["make", "model", "engine_type", "mileage", "fuel_type", "price", "color"],
                        "transformed"),
        "d_customer": _dense("customer_id", ["customer_name", "customer_age", "customer_email", "customer_phone",
                                             "customer_address", "gender", "marital_status"], "transformed"),
    }
    return "".join(f", {n} AS ({q})\n" for n, q in ctes.items())


def _tuple_join(alias: str, cols: list[str]) -> str:
    match = " AND ".join(f"t.{c} IS NOT DISTINCT FROM {alias}.{c}" for c in cols)
    present = " OR ".join(f"t.{c} IS NOT NULL" for c in cols)
    return f"({match}) AND ({present})"


def _fact_sql() -> str:
    from starforge.plans.sales import with_transformed
    car = ["make", "model", "engine_type", "mileage", "fuel_type", "price", "color"]
    cust = ["customer_name", "customer_age", "customer_email", "customer_phone", "customer_address", "gender",
            "marital_status"]
    rep = ["sales_rep_name", "sales_rep_phone", "sales_rep_email", "sales_rep_department"]
    room = ["showroom_name", "showroom_address", "showroom_pincode", "showroom_phone"]
    return with_transformed(_dims_ctes() + f"""
SELECT t.order_id, c.car_id, cu.customer_id, s.order_status_id, r.sales_rep_id, p.payment_method_id,
  sh.showroom_id, t.discounted_price, t.order_date, t.expected_delivery_date, t.commission_obtained,
  CAST(t.warranty_period AS VARCHAR) AS warranty_period, t.warranty_expiration_date, t.profit_margin, t.vin
FROM transformed t
LEFT JOIN d_car c ON {_tuple_join("c", car)}
LEFT JOIN d_customer cu ON {_tuple_join("cu", cust)}
LEFT JOIN d_status s ON t.order_status = s.order_status
LEFT JOIN d_rep r ON {_tuple_join("r", rep)}
LEFT JOIN d_payment p ON t.payment_method = p.payment_method
LEFT JOIN d_showroom sh ON {_tuple_join("sh", room)}""")


LOAD_FACT_ORDERS_SQL = _fact_sql()


def _simple_members_sql() -> str:
    from starforge.plans.sales import with_transformed
    parts = [
        ("dim_showroom", "showroom_id", "showroom_name", "d_showroom"),
        ("dim_payment_method", "payment_method_id", "payment_method", "d_payment"),
        ("dim_order_status", "order_status_id", "order_status", "d_status"),
        ("dim_color", "color_id", "color", "d_color"),
        ("dim_gender", "gender_id", "gender", "d_gender"),
        ("dim_marital_status", "marital_status_id", "marital_status", "d_marital"),
        ("dim_department", "department_id", "sales_rep_department", "d_department"),
    ]
    union = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dimension, {key} AS member_id, CAST({col} AS VARCHAR) AS member FROM {cte}"
        for name, key, col, cte in parts)
    return with_transformed(_dims_ctes() + union)


LOAD_SIMPLE_DIMENSIONS_SQL = _simple_members_sql()


def _snowflaked_summary_sql() -> str:
    from starforge.plans.sales import with_transformed
    return with_transformed(_dims_ctes() + """
SELECT 'dim_sales_rep' AS dimension, count(*) AS members, count_if(d.department_id IS NULL) AS missing_lookups
FROM d_rep r LEFT JOIN d_department d ON r.sales_rep_department = d.sales_rep_department
UNION ALL
SELECT 'dim_car', count(*), count_if(k.color_id IS NULL) FROM d_car c LEFT JOIN d_color k ON c.color = k.color
UNION ALL
SELECT 'dim_customer', count(*), count_if(g.gender_id IS NULL OR m.marital_status_id IS NULL)
FROM d_customer c LEFT JOIN d_gender g ON c.gender = g.gender
LEFT JOIN d_marital m ON c.marital_status = m.marital_status""")


LOAD_SNOWFLAKED_DIMENSIONS_SQL = _snowflaked_summary_sql()


def _column_constraints_sql() -> str:
    """Violated NOT NULL and length constraints of the SQL-built warehouse."""
    from starforge.plans.sales import with_transformed
    fact = _fact_sql()
    fact_body = fact[fact.index(_dims_ctes()) + len(_dims_ctes()):]
    stored = {
        "dim_color": ("d_color", {"color": "color"}),
        "dim_gender": ("d_gender", {"gender": "gender"}),
        "dim_marital_status": ("d_marital", {"marital_status": "marital_status"}),
        "dim_order_status": ("d_status", {"order_status": "order_status"}),
        "dim_payment_method": ("d_payment", {"payment_method": "payment_method"}),
        "dim_department": ("d_department", {"department_name": "sales_rep_department"}),
        "dim_showroom": ("d_showroom", {c: c for c in ["showroom_name", "showroom_address", "showroom_phone"]}),
        "dim_sales_rep": ("d_rep", {c: c for c in ["sales_rep_name", "sales_rep_phone", "sales_rep_email"]}),
        "dim_car": ("d_car", {c: c for c in ["make", "model", "engine_type", "fuel_type"]}),
        "dim_customer": ("d_customer", {c: c for c in ["customer_name", "customer_email", "customer_phone",
                                                        "customer_address"]}),
        "fact_orders": ("fact", {"warranty_period": "warranty_period", "vin": "vin"}),
    }
    extra_not_null = {"dim_showroom": {"showroom_pincode": "showroom_pincode"}}
    checks = []
    for table, (cte, cols) in stored.items():
        for col in W.NOT_NULL.get(table, []):
            src = {**cols, **extra_not_null.get(table, {})}[col]
            checks.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'not_null' AS rule, "
                          f"count_if({src} IS NULL) AS violations FROM {cte}")
        for col, src in cols.items():
            limit = W.MAX_LENGTH.get(table, {}).get(col, W.DEFAULT_MAX_LENGTH)
            checks.append(f"SELECT '{table}', '{col}', 'max_length', count_if(length({src}) > {limit}) FROM {cte}")
    union = "\nUNION ALL\n".join(checks)
    return with_transformed(_dims_ctes() + f", fact AS ({fact_body})\n"
                            f"SELECT * FROM ({union}) WHERE violations > 0")


CHECK_COLUMN_CONSTRAINTS_SQL = _column_constraints_sql()


def _foreign_keys_sql() -> str:
    """Orphaned references of the SQL-built warehouse, one row per relationship."""
    from starforge.plans.sales import with_transformed
    fact = _fact_sql()
    fact_body = fact[fact.index(_dims_ctes()) + len(_dims_ctes()):]
    stored = """, fact AS ({fact})
, s_car AS (SELECT c.car_id, k.color_id FROM d_car c LEFT JOIN d_color k ON c.color = k.color)
, s_customer AS (SELECT c.customer_id, g.gender_id, m.marital_status_id FROM d_customer c
    LEFT JOIN d_gender g ON c.gender = g.gender LEFT JOIN d_marital m ON c.marital_status = m.marital_status)
, s_rep AS (SELECT r.sales_rep_id, d.department_id FROM d_rep r
    LEFT JOIN d_department d ON r.sales_rep_department = d.sales_rep_department)
""".format(fact=fact_body)
    ctes = {"fact_orders": "fact", "dim_car": "s_car", "dim_customer": "s_customer", "dim_sales_rep": "s_rep",
            "dim_order_status": "d_status", "dim_payment_method": "d_payment", "dim_showroom": "d_showroom",
            "dim_color": "d_color", "dim_gender": "d_gender", "dim_marital_status": "d_marital",
            "dim_department": "d_department"}
    parts = []
    for fk in W.RELATIONSHIPS:
        child, parent = ctes[fk.child_table], ctes[fk.parent_table]
        parts.append(
            f"SELECT '{fk.child_table}' AS child_table, '{fk.child_column}' AS child_column, "
            f"'{fk.parent_table}' AS parent_table, count(*) AS orphans, count(DISTINCT k) AS distinct_orphan_keys "
            f"FROM (SELECT {fk.child_column} AS k FROM {child} WHERE {fk.child_column} IS NOT NULL "
            f"AND {fk.child_column} NOT IN (SELECT {fk.parent_column} FROM {parent}))")
    return with_transformed(_dims_ctes() + stored + "\nUNION ALL\n".join(parts))


CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()


_TABLE_CTES = {"dim_car": "d_car", "dim_customer": "d_customer", "dim_order_status": "d_status",
               "dim_payment_method": "d_payment", "dim_sales_rep": "d_rep", "dim_showroom": "d_showroom",
               "dim_color": "d_color", "dim_gender": "d_gender", "dim_marital_status": "d_marital",
               "dim_department": "d_department", "fact_orders": "transformed"}


def _registry_sql() -> str:
    """Distinct registry names with their smallest id and the row count of the SQL-built table."""
    from starforge.plans.sales import with_transformed
    counts = "\nUNION ALL\n".join(f"SELECT '{t}' AS name, count(*) AS row_count FROM {c}"
                                   for t, c in _TABLE_CTES.items())
    return with_transformed(_dims_ctes() + f""", counts AS ({counts})
SELECT r.table_name, r.first_id, c.row_count
FROM (SELECT table_name, min(id) AS first_id FROM dim_details GROUP BY table_name) r
JOIN counts c ON r.table_name = c.name""")


REGISTRY_TABLE_SCAN_SQL = _registry_sql()


def _build_outcomes_sql() -> str:
    """The audit rows a successful build writes, from the SQL-built tables."""
    from starforge.plans.sales import with_transformed
    simple = " + ".join(f"(SELECT count(*) FROM {_TABLE_CTES[s.name]})" for s in W.SIMPLE_DIMENSIONS)
    snow = " + ".join(f"(SELECT count(*) FROM {_TABLE_CTES[s.name]})" for s in W.SNOWFLAKED_DIMENSIONS)
    kept = "(SELECT count(*) FROM transformed)"
    rows = [("Data Reading", "(SELECT count(*) FROM car_sales_raw)"), ("Price Validation", kept),
            ("Data Cleaning", kept), ("Data Transformation", kept), ("Dimension Creation", simple),
            ("Custom Dimension Creation", snow), ("Fact Creation", kept), ("S3 Upload", kept)]
    body = "\nUNION ALL\n".join(f"SELECT '{n}' AS process_name, 'Success' AS status, "
                                 f"CAST({v} AS BIGINT) AS records_processed" for n, v in rows)
    return with_transformed(_dims_ctes() + body)


BUILD_WAREHOUSE_SQL = _build_outcomes_sql()
