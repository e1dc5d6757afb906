"""Synthetic data: reproducible draws, balanced deals, valid generated extracts."""

from pyspark.sql import functions as F

from starforge.plans import synth as S
from starforge.plans.sales import read_raw


def test_inject_missing_rate_and_reproducibility(spark, sf01):
    raw = read_raw(spark, sf01)
    a = S.inject_missing_of(raw, 3)
    b = S.inject_missing_of(raw.repartition(5), 3)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    for c in S.MISSING_COLUMNS:
        before = raw.filter(F.col(c).isNotNull()).count()
        newly = raw.join(a.select("car_id", F.col(c).alias("_after")).distinct(), "car_id").filter(
            F.col(c).isNotNull() & F.col("_after").isNull()).select("car_id").distinct().count()
        distinct_before = raw.filter(F.col(c).isNotNull()).select("car_id").distinct().count()
        assert abs(newly / distinct_before - S.MISSING_RATE) < 0.03, (c, newly, before)
    untouched = [c for c in raw.columns if c not in S.MISSING_COLUMNS]
    assert a.select(*untouched).exceptAll(raw.select(*untouched)).count() == 0


def test_round_robin_is_balanced_and_stable(spark):
    reps = spark.createDataFrame([(f"rep {i}", f"555-{i}") for i in range(50)], "name string, phone string")
    rooms = spark.createDataFrame([(f"room {j}",) for j in range(7)] * 3, "room string")
    a = S.assign_round_robin(reps, ["name", "phone"], rooms, "room", seed=9)
    b = S.assign_round_robin(reps.repartition(4), ["name", "phone"], rooms.repartition(3), "room", seed=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = [r["count"] for r in a.groupBy("room").count().collect()]
    assert len(counts) == 7 and max(counts) - min(counts) <= 1 and a.count() == 50
    c = S.assign_round_robin(reps, ["name", "phone"], rooms, "room", seed=10)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_generated_sales_are_valid_extracts(spark, sf001):
    raw = read_raw(spark, sf001)
    gen = S.generate_sales_of(raw, 2000, seed=4)
    assert gen.columns == raw.columns and gen.count() == 2000
    assert gen.select("vin").distinct().count() == 2000
    ids = gen.agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi")).first()
    assert ids["hi"] - ids["lo"] == 1999
    assert gen.filter(F.datediff("delivery_date", "order_date") != F.datediff("order_date", "year")).count() == 0
    assert gen.join(raw.select("model").distinct(), "model", "left_anti").count() == 0
    again = S.generate_sales_of(raw, 2000, seed=4)
    assert gen.exceptAll(again).count() == 0


def test_categories_follow_their_shares(spark):
    # Made-up sales: three of four cars are teal, and half of the orders have no status.
    raw = spark.createDataFrame([("teal", None), ("teal", "Returned"), ("teal", None), ("grey", "Pending"), (None, None), (None, "Pending")],
                                "color string, order_status string")
    draws = S.category_draws(raw, 3, "i", ["color", "order_status"])
    drawn = spark.range(8000).withColumnRenamed("id", "i").withColumns(draws)
    shares = {(c, r[0]): r[1] / 8000 for c in draws for r in drawn.groupBy(c).count().collect()}
    expected = {("color", "teal"): 3 / 4, ("color", "grey"): 1 / 4, ("order_status", None): 1 / 2,
                ("order_status", "Returned"): 1 / 6, ("order_status", "Pending"): 1 / 3}
    assert shares.keys() == expected.keys() and all(abs(shares[k] - expected[k]) < 0.03 for k in expected)


def test_people_have_unique_names_and_phones(spark):
    from starforge.operators.keys import assign_dense_keys
    firsts = assign_dense_keys(spark.createDataFrame([("Ana",), ("bo",), ("Cy",)], "first string"), ["first"], "_f")
    lasts = assign_dense_keys(spark.createDataFrame([("lee",), ("Moss",)], "last string"), ["last"], "_l")
    people = S.with_people(spark.range(50).withColumnRenamed("id", "i"), "i", firsts, lasts, seed=1)
    rows = people.collect()
    assert len({r["customer_name"] for r in rows}) == 50 and len({r["customer_phone"] for r in rows}) == 50
    assert all(r["customer_name"] == r["customer_name"].lower() for r in rows)
    assert all(r["customer_email"].endswith("@example.com") for r in rows)
