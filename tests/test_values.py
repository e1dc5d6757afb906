"""Values that real extracts get wrong: impossible warranties, corrected orders, records that don't fit the layout."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions.columns import add_years
from starforge.plans.reports import commission_by_rep_month_of
from starforge.plans.sales import clean, read_raw, transformed_sales, validate
from starforge.schemas import EXTRACT_COLUMNS
from starforge.sources.landing import faulty_records, parse_extracts


def test_impossible_warranty_gives_null(spark):
    rows = spark.createDataFrame([(dt.date(2024, 2, 29), n) for n in (1, 300_000_000, 2_147_483_647, -5000, None)],
                                 "d date, n int")
    assert [r[0] for r in rows.select(add_years("d", "n")).collect()] == [dt.date(2025, 2, 28), None, None, None, None]


def test_corrected_order_pays_commission_once(spark, sf001):
    row = transformed_sales(spark, sf001).filter("sales_rep_name is not null and order_date is not null").limit(1) \
        .withColumns({"order_status": F.lit("Completed"), "commission_obtained": F.lit(0.1).cast("decimal(10,2)")})
    first = row.first()
    later = row.withColumns({"car_id": F.lit(first.car_id + 1), "ingested_at": F.col("ingested_at") + F.expr("INTERVAL 1 DAY")})
    once, twice = (commission_by_rep_month_of(df).collect() for df in (row, row.unionByName(later)))
    assert once == twice and once[0].orders == 1


def test_redelivered_records_are_cleaned_once(spark, sf001):
    valid, _ = validate(read_raw(spark, sf001))
    once = clean(valid, dedupe=True)
    assert once.count() == valid.distinct().count() == valid.select("car_id").distinct().count()
    assert once.exceptAll(clean(valid.unionByName(valid.limit(9)), dedupe=True)).count() == 0


def test_reports_without_mileage_scan_the_sales_once(spark, sf001):
    from starforge.plans.reports import sales_by_showroom_status
    plan = sales_by_showroom_status(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_faulty_landed_records(spark):
    def record(**values):
        return ",".join(values.get(c, "") for c in EXTRACT_COLUMNS)

    # Made-up extract: a good record over two lines, a bad price and date, a short and a long record.
    records = [record(car_id="1", customer_address='"12 Elm Road,\nTown ""North"""'),
               record(car_id="2", price="n/a", order_date="31/12/2023"), "3,Make,Model", record(car_id="4") + ",more"]
    path = "landing/sales/2024 05/é+a.csv"
    objects = spark.createDataFrame(
        [(path, "﻿" + "\r\n".join([",".join(EXTRACT_COLUMNS), *records]) + "\r\n\r\n"),
         ("landing/sales/x.csv.tmp", "a\n1"), ("landing/sales/_x.csv", "a\n1"), ("landing/misc/y.csv", "a\n1"),
         ("landing/sales/empty.csv", "")], "path string, content string")
    rows = parse_extracts(objects).collect()
    assert [r.car_id for r in rows] == [1, 2, 3, 4] and {r.source_file for r in rows} == {path}
    assert rows[0].customer_address == '12 Elm Road,\nTown "North"' and rows[1].price is None
    width = len(EXTRACT_COLUMNS)
    assert [tuple(r) for r in faulty_records(objects).collect()] == [
        (path, 2, width, "price,order_date", records[1]), (path, 3, 3, "", records[2]),
        (path, 4, width + 1, "", records[3])]


def test_large_arrays_are_not_broadcast(spark):
    from starforge.operators.sizing import sized
    few = spark.range(40).selectExpr("id", "array_repeat(id, 300000) AS held", "map('a', struct(id, 'text')) AS more")
    table = sized(few)
    assert table.rows == 40 and table.size_bytes > 40 * 300_000 * 8 and not table.small()
    assert sized(few.drop("held")).small() and sized(few.selectExpr("id", "cast(null AS array<string>) AS held")).size_bytes < 2000
