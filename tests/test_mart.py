"""Customer versions follow one another without gaps, whatever the order and number of deliveries."""

import datetime as dt

from starforge.plans.mart import CUSTOMER_DETAILS, customer_history

DAYS = [dt.datetime(2024, 1, day) for day in range(1, 9)]


def test_versions_of_a_customer(spark):
    # Made-up customers: p1 moves and moves back, p2 is only loaded; a sale at the same moment beats the member.
    details = "customer_name string, customer_email string, customer_address string"
    loaded = spark.createDataFrame(
        [(1, "p1", "ann", None, "A", "F", None, DAYS[0]), (2, "p2", "bo", None, "X", None, None, DAYS[1]),
         (3, "p1", "ann", None, "Z", "F", None, DAYS[2]), (4, None, "no", None, "Q", None, None, DAYS[0])],
        f"customer_id long, customer_phone string, {details}, gender string, marital_status string, loaded_at timestamp")
    sales = spark.createDataFrame(
        [(7, "p1", "ann", None, "B", "F", None, DAYS[2]), (6, "p1", "ann", None, "C", "F", None, DAYS[2]),
         (8, "p1", "ann", None, "B", "F", None, DAYS[3]), (9, "p1", "ann", None, "A", "F", None, DAYS[5])],
        f"car_id long, customer_phone string, {details}, customer_gender string, customer_marital_status string, "
        "ingested_at timestamp")
    for cleaned in (sales, sales.unionByName(sales).repartition(3)):
        got = sorted((r.customer_phone, r.customer_address, r.valid_from, r.valid_to, r.is_current)
                     for r in customer_history(loaded, cleaned).collect())
        assert got == [("p1", "A", DAYS[0], DAYS[2], False), ("p1", "A", DAYS[5], None, True),
                       ("p1", "B", DAYS[2], DAYS[5], False), ("p2", "X", DAYS[1], None, True)]
    assert set(CUSTOMER_DETAILS) < set(customer_history(loaded, sales).columns)
