import pytest

from starforge.plans import build as B
from starforge.plans import cube as C
from starforge.plans import merges as M
from starforge.plans import reports as R
from starforge.sources import registry as REG
from tests.oracle import assert_matches

CASES = [
    (R.data_quality_profile, R.DATA_QUALITY_PROFILE_SQL),
    (R.duplicate_order_report, R.DUPLICATE_ORDER_REPORT_SQL),
    (B.load_fact_orders, B.LOAD_FACT_ORDERS_SQL),
    (B.load_simple_dimensions, B.LOAD_SIMPLE_DIMENSIONS_SQL),
    (B.load_snowflaked_dimensions, B.LOAD_SNOWFLAKED_DIMENSIONS_SQL),
    (B.check_column_constraints_query, B.CHECK_COLUMN_CONSTRAINTS_SQL),
    (B.check_foreign_keys_query, B.CHECK_FOREIGN_KEYS_SQL),
    (B.registry_table_scan, B.REGISTRY_TABLE_SCAN_SQL),
    (B.build_warehouse, B.BUILD_WAREHOUSE_SQL),
    (R.derive_email_query, R.DERIVE_EMAIL_SQL),
    (REG.dimension_load_order, REG.DIMENSION_LOAD_ORDER_SQL),
    (C.sales_cube, C.SALES_CUBE_SQL),
    (C.status_inference_accuracy, C.STATUS_INFERENCE_ACCURACY_SQL),
    (M.customer_entity_resolution, M.CUSTOMER_ENTITY_RESOLUTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), data_dir, sql)
