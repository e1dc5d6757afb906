import pytest

from starforge.plans import reports as R
from tests.oracle import assert_matches

CASES = [
    (R.sales_by_showroom_status, R.SALES_BY_SHOWROOM_STATUS_SQL),
    (R.monthly_sales_by_model, R.MONTHLY_SALES_BY_MODEL_SQL),
    (R.top_sales_reps, R.TOP_SALES_REPS_SQL),
    (R.repeat_customers, R.REPEAT_CUSTOMERS_SQL),
    (R.discount_rate_by_model, R.DISCOUNT_RATE_BY_MODEL_SQL),
    (R.delivery_lead_time_by_showroom, R.DELIVERY_LEAD_TIME_BY_SHOWROOM_SQL),
    (R.warranty_expiring_orders, R.WARRANTY_EXPIRING_ORDERS_SQL),
    (R.cancellation_rate_by_payment, R.CANCELLATION_RATE_BY_PAYMENT_SQL),
    (R.late_arrivals_by_month, R.LATE_ARRIVALS_BY_MONTH_SQL),
    (R.showroom_monthly_rank, R.SHOWROOM_MONTHLY_RANK_SQL),
    (R.namesake_customers, R.NAMESAKE_CUSTOMERS_SQL),
    (R.car_join_fanout, R.CAR_JOIN_FANOUT_SQL),
    (R.reject_summary_by_file, R.REJECT_SUMMARY_BY_FILE_SQL),
    (R.mean_mileage_by_model, R.MEAN_MILEAGE_BY_MODEL_SQL),
    (R.dedupe_exact_rows, R.DEDUPE_EXACT_ROWS_SQL),
    (R.distinct_car_configurations, R.DISTINCT_CAR_CONFIGURATIONS_SQL),
    (R.align_to_schema_query, R.ALIGN_TO_SCHEMA_SQL),
    (R.preview_rows_query, R.PREVIEW_ROWS_SQL),
    (R.commission_by_rep_month, R.COMMISSION_BY_REP_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), data_dir, sql)
