"""Whole warehouse runs: audit rows, reruns, failures, rejects and publication."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.operators.audit import AuditLog
from starforge.plans import build as B
from starforge.plans.sales import REJECT_CSV_OPTIONS, read_raw, read_rejects, validate
from starforge.schemas import STAGES
from starforge.sources.files import publish_dataset
from starforge.sources.store import TableStore


def _tables(store):
    names = ["dim_color", "dim_customer", "dim_car", "dim_sales_rep", "fact_orders"]
    return {n: sorted(map(tuple, store.read(n).collect()), key=str) for n in names}


def test_build_twice_gives_identical_tables(spark, odd, scratch):
    raw = read_raw(spark, odd)
    root_a, root_b = f"{scratch}/build-a", f"{scratch}/build-b"
    audit = B.run_build(spark, raw, root_a, f"{root_a}/pub")
    rows = {r[2]: (r[5], r[8]) for r in audit.rows}
    assert list(rows) == STAGES and all(status == "Success" for status, _ in rows.values())
    kept, rejected = validate(raw)
    assert rows["Data Reading"][1] == raw.count()
    assert rows["Price Validation"][1] == kept.count() == rows["Fact Creation"][1] == rows["S3 Upload"][1]
    B.run_build(spark, raw.repartition(7), root_b, f"{root_b}/pub")
    assert _tables(TableStore(spark, f"{root_a}/warehouse")) == _tables(TableStore(spark, f"{root_b}/warehouse"))
    # The reject CSV reads back to the rejected rows, multi-line and quoted text included.
    back = read_rejects(TableStore(spark, f"{root_a}/warehouse"))
    assert back.exceptAll(rejected).count() == 0 and rejected.exceptAll(back).count() == 0


def test_failed_stage_is_logged_and_raised(spark, sf001, scratch):
    root = f"{scratch}/build-fail"
    audit = AuditLog(spark, f"{root}/process_log")
    broken = read_raw(spark, sf001).withColumn("price", F.col("price").cast("string"))
    broken = broken.withColumn("price", F.when(F.col("price").isNotNull(), F.lit("x")).cast("int"))
    with pytest.raises(Exception):
        B.run_build(spark, broken, root, f"{root}/pub", audit=audit)
    logged = audit.read().orderBy("log_id").collect()
    assert logged[-1]["status"] == "Failed" and logged[-1]["error_message"]
    assert all(r["status"] == "Success" for r in logged[:-1])


def test_clean_rerun_replaces_rejects(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/rejects-store")
    raw = read_raw(spark, sf001)
    assert validate(raw)[1].count() > 0
    for rows in (raw, raw.filter(F.col("price") >= 0)):
        build = store.new_build()
        build.write("rejects", validate(rows)[1], fmt="csv", **REJECT_CSV_OPTIONS)
        build.publish()
    assert read_rejects(store).count() == 0


def test_publication_replaces_previous(spark, scratch):
    src = f"{scratch}/pub-src"
    spark.range(10).write.parquet(f"{src}/a")
    spark.range(5).write.parquet(f"{src}/nested/b")
    spark.range(3).write.json(f"{src}/not-parquet")
    first, rows = publish_dataset(spark, src, f"{scratch}/pub-target")
    assert first.count() == rows == 15
    for _ in range(2):
        publish_dataset(spark, f"{src}/a", f"{scratch}/pub-target")
    assert pq.read_table(f"{scratch}/pub-target").num_rows == 10


def test_failed_publication_leaves_the_previous_one(spark, scratch, monkeypatch):
    from starforge.sources import files
    target, rename = f"{scratch}/pub-undo", files._rename
    spark.range(4).write.parquet(f"{scratch}/undo-src")
    publish_dataset(spark, f"{scratch}/undo-src", target)

    def fail_once(hadoop, source, place):
        if "-new-" in source.toString():
            raise OSError("storage is away")
        rename(hadoop, source, place)

    with monkeypatch.context() as m:
        m.setattr(files, "_rename", fail_once)
        with pytest.raises(OSError):
            publish_dataset(spark, f"{scratch}/undo-src", target)
    assert pq.read_table(target).num_rows == 4


def test_rejects_keep_empty_text_and_microseconds(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/odd-rejects").new_build()
    landed = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    rejected = validate(read_raw(spark, sf001).limit(3).withColumns({
        "price": F.lit(None).cast("int"), "color": F.lit(""), "make": F.lit(None).cast("string"),
        "customer_address": F.lit('1 Made-up Road,\n"North"'), "ingested_at": F.lit(landed).cast("timestamp_ntz")}))[1]
    store.write("rejects", rejected, fmt="csv", **REJECT_CSV_OPTIONS)
    back = read_rejects(store)
    assert back.count() == 3 and back.exceptAll(rejected).count() == 0


@pytest.mark.parametrize("broken, stage", [("build_dimensions", "Dimension Creation"), ("build_fact", "Fact Creation")])
def test_any_failed_stage_leaves_one_row(spark, sf001, scratch, monkeypatch, broken, stage):
    root = f"{scratch}/fail-{broken}"
    audit = AuditLog(spark, f"{root}/process_log")

    def fail(*_args, **_kwargs):
        raise RuntimeError("interrupted")

    with monkeypatch.context() as m:
        m.setattr(B.W, broken, fail)
        with pytest.raises(RuntimeError):
            B.run_build(spark, read_raw(spark, sf001), root, f"{root}/pub", audit=audit)
    assert [r[2] for r in audit.rows if r[5] == "Failed"] == [stage] and audit.rows[-1][2] == stage


def _stop(*_args, **_kwargs):
    raise RuntimeError("interrupted")


def test_restarted_restarts_finish_the_build(spark, odd, scratch, monkeypatch):
    raw, root = read_raw(spark, odd), f"{scratch}/build-restart"

    def run(run_id, broken=None, resume_run=None):
        audit = AuditLog(spark, f"{root}/process_log", run_id=run_id)
        with monkeypatch.context() as m:
            if broken:
                m.setattr(*broken, _stop)
                with pytest.raises(RuntimeError):
                    B.run_build(spark, raw, root, f"{root}/pub", audit=audit, resume_run=resume_run)
            else:
                B.run_build(spark, raw, root, f"{root}/pub", audit=audit, resume_run=resume_run)
        return [(r[2], r[5]) for r in audit.rows]

    assert run(1, (B.W, "build_fact"))[-1] == ("Fact Creation", "Failed")
    assert run(2, (B.W, "build_fact"), resume_run=1) == [("Fact Creation", "Failed")]
    assert run(3, (B, "publish_dataset"), resume_run=2) == [("Fact Creation", "Success"), ("S3 Upload", "Failed")]
    monkeypatch.delattr(B.W, "build_dimensions")  # no later restart may need it
    assert run(4, resume_run=1) == [("S3 Upload", "Success")]  # any run of the build can be named
    with pytest.raises(ValueError, match="complete"):
        B.run_build(spark, raw, root, f"{root}/pub", resume_run=3)
    with pytest.raises(ValueError, match="no stage"):
        B.run_build(spark, raw, root, f"{root}/pub", resume_run=99)
    monkeypatch.undo()
    full = f"{scratch}/build-full-for-restart"
    B.run_build(spark, raw, full, f"{full}/pub")
    assert _tables(TableStore(spark, f"{root}/warehouse")) == _tables(TableStore(spark, f"{full}/warehouse"))
    assert pq.read_table(f"{root}/pub").num_rows == pq.read_table(f"{full}/pub").num_rows


def test_integrity_report_finds_planted_violations(spark, sf001):
    from starforge.plans.sales import transformed_sales
    tables = B.warehouse_tables(transformed_sales(spark, sf001))
    color = tables["dim_color"]
    tables["dim_color"] = color.unionByName(color.limit(1))
    fact = tables["fact_orders"]
    tables["fact_orders"] = fact.unionByName(fact.limit(2).withColumn("showroom_id", F.lit(10_000).cast("bigint")))
    found = {(r["kind"], r["table_name"], r["column_name"]): r["violations"]
             for r in B.integrity_report(tables).collect()}
    assert found[("primary_key", "dim_color", "color_id")] == 2
    assert found[("foreign_key", "fact_orders", "showroom_id")] == 2
    assert ("column", "dim_customer", "customer_address") in found
