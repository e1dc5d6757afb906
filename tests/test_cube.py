"""Sales totals are the same however the sales are spread over tasks."""

import datetime as dt

from starforge.plans.cube import cube_of


def test_customers_are_counted_once_over_many_tasks(spark):
    # Made-up sales: p1 buys in two showrooms, two sales have no phone, and order 5 was corrected.
    day = dt.datetime(2024, 1, 5)
    sales = [(1, 1, "p1", "North", 10), (2, 2, "p1", "South", 20), (3, 3, None, "North", 30), (4, 4, None, "South", 40),
             (5, 5, "p2", "North", 99), (6, 5, "p2", "North", 50), (7, 6, "p3", None, 60)]
    transformed = spark.createDataFrame(
        [(car, order, day, phone, None, day.date(), room, "M", "Completed", "Cash", None, price) for car, order, phone, room, price in sales],
        "car_id long, order_id long, ingested_at timestamp, customer_phone string, profit_margin decimal(10,2), order_date date, "
        "showroom_name string, model string, order_status string, payment_method string, discounted_price decimal(10,2), price int")
    found = cube_of(transformed, rows_per_task=1).collect()
    assert len({r.grouped_by for r in found}) == 32
    assert {(r.grouped_by, r.showroom_name, r.orders, r.customers, int(r.amount), r.total_discount) for r in found
            if r.grouped_by in ("", "showroom_name")} == {
        ("", None, 6, 3, 210, None), ("showroom_name", "North", 3, 2, 90, None), ("showroom_name", "South", 2, 1, 60, None),
        ("showroom_name", None, 1, 1, 60, None)}
