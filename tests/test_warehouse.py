import pytest
from pyspark.sql import functions as F

from starforge.plans import build as B
from starforge.plans import reports as R
from starforge.plans.sales import transformed_sales
from starforge.sources import files as FS
from tests.oracle import assert_matches, rows_of

DIMS = [
    (B.dim_color, B.DIM_COLOR_SQL), (B.dim_payment_method, B.DIM_PAYMENT_METHOD_SQL),
    (B.dim_order_status, B.DIM_ORDER_STATUS_SQL), (B.dim_gender, B.DIM_GENDER_SQL),
    (B.dim_marital_status, B.DIM_MARITAL_STATUS_SQL), (B.dim_department, B.DIM_DEPARTMENT_SQL),
    (B.dim_showroom, B.DIM_SHOWROOM_SQL), (B.dim_sales_rep, B.DIM_SALES_REP_SQL),
    (B.dim_car, B.DIM_CAR_SQL), (B.dim_customer, B.DIM_CUSTOMER_SQL),
    (B.check_primary_keys_query, B.CHECK_PRIMARY_KEYS_SQL),
    (FS.landing_file_manifest, FS.LANDING_FILE_MANIFEST_SQL),
]


@pytest.mark.parametrize("query,sql", DIMS, ids=[q.__name__ for q, _ in DIMS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimension_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_fact_one_row_per_sale_and_law(spark, odd):
    transformed = transformed_sales(spark, odd)
    dims = B.build_dimensions(transformed)
    from starforge.plans.warehouse import build_fact
    fact = build_fact(transformed, dims)
    assert fact.count() == transformed.count()
    # Grouping the fact by keys and joining names back equals the direct report.
    via_fact = (fact.groupBy("showroom_id", "order_status_id")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("profit_margin").alias("total_discount"))
                .join(dims["dim_showroom"].stored(), "showroom_id", "left")
                .join(dims["dim_order_status"].stored(), "order_status_id", "left")
                .groupBy("showroom_name", "order_status")
                .agg(F.sum("orders").alias("orders"), F.sum("total_discount").alias("total_discount")))
    assert sorted(rows_of(via_fact), key=str) == sorted(rows_of(R.orders_by_showroom_status_of(transformed)), key=str)
    tables = B.warehouse_tables(transformed)
    assert B.foreign_key_report(tables).filter(F.col("orphans") > 0).count() == 0
    assert B.warehouse_key_report(tables).count() == 0


def test_keys_agree_over_any_number_of_ranges(spark, sf001, monkeypatch):
    from starforge.operators import keys as K
    from starforge.plans import warehouse as W
    transformed = transformed_sales(spark, sf001)
    small = {n: sorted(map(tuple, d.stored().collect()), key=str) for n, d in W.build_all_dimensions(transformed).items()}
    monkeypatch.setattr(K, "TARGET_PARTITION_BYTES", 1000)
    ranged = {n: sorted(map(tuple, d.stored().collect()), key=str)
              for n, d in W.build_all_dimensions(transformed.repartition(5)).items()}
    assert small == ranged
