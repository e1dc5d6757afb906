"""Reported history, recovery of rejects, anonymous publication and loads of the landing area."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators.sizing import materialize
from starforge.plans import anonymous, history, landed, recovery
from starforge.plans.sales import clean, mileage_means, read_raw, read_rejects, stage_store, transform, transformed_sales, validate, validation_stage
from starforge.sources.landing import faulty_records, parse_extracts
from starforge.sources.store import TableStore
from tests.oracle import assert_matches


@pytest.mark.parametrize("query,sql", [(history.monthly_sales_as_reported, history.MONTHLY_SALES_AS_REPORTED_SQL),
                                       (recovery.recover_rejected_sales, recovery.RECOVER_REJECTED_SALES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_later_records_leave_earlier_reports_alone(spark, sf001):
    sales = transformed_sales(spark, sf001, mileage=False)
    middle = sorted(r[0] for r in sales.select(F.last_day("ingested_at")).distinct().collect())[5]
    before = history.sales_as_reported(sales.filter(F.last_day("ingested_at") <= F.lit(middle)))
    after = history.sales_as_reported(sales).filter(F.col("as_of") <= F.lit(middle))
    assert sorted(before.collect(), key=str) == sorted(after.collect(), key=str)


def test_recovery_moves_each_row_once_even_if_it_fails_halfway(spark, sf001, monkeypatch):
    store, audit = stage_store(spark, "recovery-test")
    valid = validation_stage(read_raw(spark, sf001), store, audit)
    store.write("transformed", transform(clean(valid, means=mileage_means(valid))))
    kept, quarantined = store.read("transformed").count(), read_rejects(store).count()
    write = TableStore.write

    def fail(self, table, *args, **options):
        if table == "rejects":
            raise OSError("storage is away")
        return write(self, table, *args, **options)

    with monkeypatch.context() as m:
        m.setattr(TableStore, "write", fail)
        with pytest.raises(OSError):
            recovery.recover_rejects(store, valid)
    recovered = recovery.recover_rejects(store, valid).count()
    assert recovered > 0 and read_rejects(store).count() == quarantined - recovered
    assert recovery.recover_rejects(store, valid).count() == 0
    assert store.read("transformed").count() == kept + recovered


def test_equally_frequent_prices_are_no_list_price(spark):
    rows = [(1, "a", 5), (1, "a", 5), (2, "a", 7), (3, "b", 5), (4, "b", 5), (5, "b", 9), (6, None, 3), (7, "c", 0)]
    found = recovery.list_prices(spark.createDataFrame(rows, "car_id long, model string, price int"))
    assert [tuple(r) for r in found.collect()] == [("b", 5)]


def _check_classes(sales, published, least):
    """Each sale lies in one class of its block, and no class is too small or could be cut."""
    sales["day"] = sales["order_date"]
    for block, classes in published.groupby(["gender", "marital_status"], dropna=False):
        def same(column, value):
            return sales[column].isna() if value is None or value != value else sales[column] == value
        own = sales[same("gender", block[0]) & same("marital_status", block[1])]
        for _, c in classes.drop_duplicates(["age_from", "age_to", "ordered_from", "ordered_to", "pincode_from", "pincode_to"]).iterrows():
            inside = np.ones(len(own), bool)
            for column, low, high in (("customer_age", c.age_from, c.age_to), ("day", c.ordered_from, c.ordered_to),
                                      ("showroom_pincode", c.pincode_from, c.pincode_to)):
                inside &= (own[column].isna() if low is None or low != low else (own[column] >= low) & (own[column] <= high)).to_numpy()
            members = own[inside]
            same_class = (classes[["age_from", "age_to", "ordered_from", "ordered_to", "pincode_from", "pincode_to"]].astype(str)
                          == c[["age_from", "age_to", "ordered_from", "ordered_to", "pincode_from", "pincode_to"]].astype(str)).all(axis=1)
            assert len(members) == same_class.sum()
            assert members["customer_phone"].nunique() >= least
            for column in ("customer_age", "day", "showroom_pincode"):
                for value in members[column].dropna().unique():
                    lower = members[members[column] <= value]["customer_phone"].nunique()
                    upper = members[members[column] > value]["customer_phone"].nunique()
                    assert min(lower, upper) < least


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("task_points", [40, 200_000])
def test_anonymous_classes_hold_enough_customers_and_cannot_be_cut(spark, data_root, folder, task_points):
    sales = transformed_sales(spark, f"{data_root}/{folder}", mileage=False)
    published = anonymous.anonymous_sales(sales, 10, task_points)
    assert not {"customer_name", "customer_phone", "vin", "order_id"} & set(published.columns)
    _check_classes(sales.select("gender", "marital_status", "customer_age", "order_date", "showroom_pincode", "customer_phone")
                   .toPandas(), published.toPandas(), 10)


def test_anonymous_sales_are_cut_without_storing_them_again(spark, monkeypatch):
    # Made-up blocks: many customers, nine of them (withheld), and twelve whose sales lie on all days (can't be cut).
    buyers = [("F", f"f{i}", 20 + i % 50, i % 400) for i in range(2000)] + [("M", f"m{i % 9}", 30, i) for i in range(300)] \
        + [(None, f"n{i % 12}" if i % 5 else None, 40, i // 12) for i in range(600)]
    sales = spark.createDataFrame(buyers, "gender string, customer_phone string, customer_age int, day int").select(
        "*", F.date_from_unix_date("day").alias("order_date"), F.lit(1).alias("showroom_pincode"),
        *[F.lit(None).cast("string").alias(c) for c in anonymous.COPIED if c != "gender"])
    stored = []
    monkeypatch.setattr(anonymous, "materialize", lambda df: stored.append(df) or materialize(df))
    published = anonymous.anonymous_sales(sales, 10, 100)
    assert len(stored) == 1
    assert {r.gender: r["count"] for r in published.groupBy("gender").count().collect()} == {"F": 2000, None: 600}
    _check_classes(sales.select("gender", "marital_status", "customer_age", "order_date", "showroom_pincode", "customer_phone")
                   .toPandas(), published.toPandas(), 10)


def test_landed_extracts_are_accounted_for(spark, sf001, scratch):
    objects = spark.read.parquet(f"{sf001}/landing_files.parquet")
    root = f"{scratch}/landed"
    found = {r["source_file"]: r for r in landed.load_landed(spark, objects, root, f"{root}/published").collect()}
    fact = TableStore(spark, f"{root}/warehouse").read("fact_orders")
    assert all(r["records"] == r["rejected_rows"] + r["fact_rows"] for r in found.values())
    assert sum(r["fact_rows"] for r in found.values()) == fact.count() > 0
    parsed = parse_extracts(objects)
    assert sum(r["records"] for r in found.values()) == parsed.count()
    assert sum(r["rejected_rows"] for r in found.values()) == validate(parsed)[1].count()
    assert sum(r["faulty_records"] for r in found.values()) == faulty_records(objects).count()
    assert any(r["records"] == 0 for r in found.values())  # an empty extract is listed too
