"""Landing-area parsing on objects built by the test (all values are made up)."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.schemas import EXTRACT_COLUMNS
from starforge.sources.landing import read_landed_extracts

HEADER = ",".join(EXTRACT_COLUMNS)


def _record(**values):
    return ",".join(values.get(c, "") for c in EXTRACT_COLUMNS)


def _write(root, rel, text, newline="\n"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))


def test_extract_parsing(spark, tmp_path):
    root = str(tmp_path / "landing-root")
    good = _record(car_id="1", price="43000", discounted_price="33363.88", order_date="2023-01-05",
                   customer_address='"12 Elm Road,\nTown ""North"""', warranty_period="3 years ")
    bad = _record(car_id="2", price="n/a", order_date="31/12/2023", customer_age="40")
    short = ",".join(["3", "Make", "Model"])
    long = _record(car_id="4", make="M") + ",extra,fields"
    _write(root, "landing/sales/2024-01-01/a.csv", "﻿" + HEADER + "\n" + good + "\n" + bad + "\n")
    _write(root, "landing/sales/2024-01-02/b.csv", HEADER + "\n" + short + "\n" + long + "\n", newline="\r\n")
    _write(root, "landing/sales/2024-01-02/deeper/c.csv", HEADER + "\n" + _record(car_id="5") + "\n")
    _write(root, "landing/sales/2024-01-02/empty.csv", "")
    _write(root, "landing/sales/2024-01-02/_SUCCESS", "")
    _write(root, "landing/sales/2024-01-02/part.csv.tmp", HEADER + "\n" + _record(car_id="9") + "\n")
    _write(root, "landing/misc/contacts.csv", "id,name\n1,someone\n")
    rows = {r["car_id"]: r for r in read_landed_extracts(spark, root).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    one = rows[1]
    assert one["discounted_price"] == Decimal("33363.88") and one["price"] == 43000
    assert one["customer_address"] == '12 Elm Road,\nTown "North"'
    assert one["warranty_period"] == "3 years " and one["order_date"] == dt.date(2023, 1, 5)
    assert one["source_file"] == "landing/sales/2024-01-01/a.csv"
    assert rows[2]["price"] is None and rows[2]["order_date"] is None and rows[2]["customer_age"] == 40
    assert rows[3]["make"] == "Make" and rows[3]["model"] == "Model" and rows[3]["warranty_period"] is None
    assert rows[4]["make"] == "M" and rows[4]["warranty_period"] is None
    assert rows[5]["source_file"] == "landing/sales/2024-01-02/deeper/c.csv"


def test_object_listing_skips_empty_and_marker_objects(spark, tmp_path):
    from starforge.sources.files import list_objects
    root = str(tmp_path / "objects")
    _write(root, "landing/sales/d/a.csv", "x,y\n1,2\n")
    _write(root, "landing/sales/d/deep/b.csv", "x\n")
    _write(root, "landing/sales/d/empty.csv", "")
    _write(root, "landing/sales/d/_SUCCESS", "")
    _write(root, "landing/misc/c.txt", "hello")
    got = sorted((r["path"].rsplit("/objects/", 1)[1], r["size_bytes"]) for r in list_objects(spark, root).collect())
    assert got == [("landing/misc/c.txt", 5), ("landing/sales/d/a.csv", 8), ("landing/sales/d/deep/b.csv", 2)]


def test_large_file_is_read_by_several_tasks(spark, tmp_path):
    from starforge.sources.files import read_extract_csv
    from starforge.sources.records import csv_records
    rng = random.Random(8)
    # Made-up addresses with line breaks, doubled quotes and commas; one is longer than a task's part of the file.
    records = [_record(car_id=str(i), make=f"M{i}", warranty_period="1 year", customer_address='"' + "".join(
        rng.choices(["a", "\n", "\r\n", '""', ",", "Street "], k=9000 if i == 70 else rng.randrange(12))) + '"') for i in range(400)]
    folder = tmp_path / "large"
    _write(str(folder), "landing/sales/a.csv", "\ufeff" + HEADER + "\r\n" + "\r\n".join(records[:399]) + "\n\n" + records[399])
    with_parts = {"spark.sql.files.maxPartitionBytes": "4000", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in with_parts}
    try:
        for key, value in with_parts.items():
            spark.conf.set(key, value)
        assert spark.read.text(str(folder / "landing/sales")).rdd.getNumPartitions() > 10
        found = sorted((r.record for r in csv_records(spark, str(folder / "landing/sales")).collect()), key=lambda x: int(x.split(",")[0]))
        assert found == records
        got = read_landed_extracts(spark, str(folder)).drop("source_file")
        whole = read_extract_csv(spark, str(folder / "landing/sales"))
        # Reading a whole file turns CRLF in quotes into LF.
        plain = got.withColumn("customer_address", F.replace("customer_address", F.lit("\r\n"), F.lit("\n")))
        assert got.count() == 400 and plain.exceptAll(whole).count() == 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
