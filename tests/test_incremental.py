"""An incremental load on top of a full build keeps keys and references consistent."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from starforge.operators.audit import AuditLog
from starforge.plans import build as B
from starforge.plans.incremental import incremental_load
from starforge.plans.sales import read_raw, transformed_sales
from starforge.sources.store import TableStore


def test_increment_appends_fact_rows(spark, sf001, scratch, monkeypatch):
    raw = read_raw(spark, sf001)
    cut = dt.datetime(2024, 1, 1)
    early = raw.filter(F.col("ingested_at") < F.lit(cut))
    root = f"{scratch}/incremental"
    audit = AuditLog(spark, f"{root}/process_log", run_id=1)
    B.run_build(spark, early, root, f"{root}/pub", audit=audit)
    store = TableStore(spark, f"{root}/warehouse")
    before = {n: store.read(n) for n in ["dim_customer", "dim_car"]}
    before_rows = {n: sorted(map(tuple, df.collect()), key=str) for n, df in before.items()}
    # The build's Data Reading row ended after every early row landed, so the watermark
    # is set explicitly here to the cut between the two parts.
    log = spark.createDataFrame([(1, 1, "Data Reading", cut, cut, "Success")],
                                "log_id long, run_id long, process_name string, start_time timestamp_ntz, "
                                "end_time timestamp_ntz, status string")
    from starforge.plans import incremental as I
    with monkeypatch.context() as m:  # a load that fails before its facts are published
        m.setattr(I, "require_integrity", lambda tables: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_load(spark, raw, log, root)
    added = incremental_load(spark, raw, log, root).count()
    again = AuditLog(spark, f"{root}/process_log", run_id=9)
    assert incremental_load(spark, raw, log, root, again).count() == added  # the log row was lost, not the load
    assert [(r[2], r[4]) for r in again.rows] == [("Data Reading", raw.agg(F.max("ingested_at")).first()[0])]
    newer = raw.limit(50).withColumns({"ingested_at": F.lit(dt.datetime(2040, 1, 1)).cast("timestamp_ntz"),
                                       "price": F.lit(5), "color": F.lit("Plaid")})
    grown = incremental_load(spark, raw.unionByName(newer), log, root)  # the log row was lost again, and more has landed
    assert grown.count() == added + 50 and store.read("fact_orders").count() == transformed_sales(spark, sf001).count() + 50
    members = store.read_loads("dim_color").groupBy("load").count().collect()
    assert sum(r["count"] for r in members if r["load"]) == store.read("dim_color").count() - \
        next(r["count"] for r in members if not r["load"]) and store.read("dim_color").filter("color = 'Plaid'").count() == 1
    fact = store.read("fact_orders")
    late = transformed_sales(spark, sf001).filter(F.col("ingested_at") >= F.lit(cut)).count()
    assert added == late and fact.count() == transformed_sales(spark, sf001).count() + 50
    tables = {n: store.read(n) for n in ["dim_car", "dim_customer", "dim_order_status", "dim_sales_rep",
                                         "dim_payment_method", "dim_showroom", "dim_color", "dim_gender",
                                         "dim_marital_status", "dim_department"]}
    tables["fact_orders"] = fact
    assert B.foreign_key_report(tables).filter(F.col("orphans") > 0).count() == 0
    assert B.warehouse_key_report(tables).count() == 0
    for n, rows in before_rows.items():
        after = store.read(n)
        kept = {tuple(r) for r in after.collect()}
        assert all(r in kept for r in rows)


def test_corrections_replace_their_order(spark, sf001, scratch, monkeypatch):
    from starforge.operators.merge import latest_per_key
    from starforge.plans import incremental as I
    raw, cut, root = read_raw(spark, sf001), dt.datetime(2024, 1, 1), f"{scratch}/corrections"
    B.run_build(spark, raw.filter(F.col("ingested_at") <= F.lit(cut)), root, f"{root}/pub")
    log = spark.createDataFrame([(1, 1, "Data Reading", cut, cut, "Success")],
                                "log_id long, run_id long, process_name string, start_time timestamp_ntz, "
                                "end_time timestamp_ntz, status string")
    with monkeypatch.context() as m:  # members are stored, facts are not
        m.setattr(I, "merge_into", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            I.merge_corrections(spark, raw, log, root)
    first = sorted(map(tuple, I.merge_corrections(spark, raw, log, root).collect()), key=str)
    assert sorted(map(tuple, I.merge_corrections(spark, raw, log, root).collect()), key=str) == first
    priced = raw.filter("price >= 0").select("order_id", "car_id", "ingested_at", "vin", "order_status")
    latest = {r.order_id: r for r in latest_per_key(priced, "order_id", ["ingested_at", "car_id"]).collect()}
    assert sorted(row[0] for row in first) == sorted(latest)
    store = TableStore(spark, f"{root}/warehouse")
    status = {r.order_status_id: r.order_status for r in store.read("dim_order_status").collect()}
    for row in first:
        order = latest[row[0]]
        assert row[-1] == order.vin and (order.order_status is None or status[row[3]] == order.order_status)


def test_first_merge_takes_the_keys_that_the_build_has_stored(spark, tmp_path):
    from starforge.plans.incremental import ORDER_VERSION, _built_records
    from starforge.schemas import FACT_COLUMNS
    store = TableStore(spark, str(tmp_path)).new_build()
    fact = spark.range(3).select(*[F.col("id").alias(c) for c in [*FACT_COLUMNS, *ORDER_VERSION]])
    store.write("fact_orders", fact)  # there are no sales and dimensions to look keys up in
    store.write("fact_orders", fact.limit(1), load=5)
    assert sorted(map(tuple, _built_records(store).collect())) == sorted(map(tuple, fact.collect()))
