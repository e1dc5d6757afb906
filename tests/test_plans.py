"""Physical plans stay JVM-side and never form a Cartesian product."""

import contextlib
import io

import pytest

from starforge.plans import auditlog, build, merges, models, reports, synth

QUERIES = [
    reports.sales_by_showroom_status, reports.top_sales_reps, reports.showroom_monthly_rank,
    reports.duplicate_order_report, reports.data_quality_profile, reports.car_join_fanout,
    build.dim_customer, build.check_primary_keys_query, auditlog.resume_failed_run,
    merges.upsert_latest_orders, models.forecast_monthly_orders, synth.inject_missing,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf001, query):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        query(spark, sf001).explain("formatted")
    plan = buf.getvalue()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad
