"""Streams: late, repeated and replayed records change no result, and a restart goes on where it stopped."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.operators.merge import latest_per_key, merge_into, read_merged
from starforge.plans.sales import read_raw
from starforge.schemas import RAW_SCHEMA
from starforge.streaming import jobs
from starforge.streaming.replay import files_per_batch, replay


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _record(car_id, order_id, landed, ordered="2024-01-05"):
    # Made-up sales records.
    values = {"car_id": car_id, "order_id": order_id, "ingested_at": landed, "showroom_name": "North",
              "order_date": dt.date.fromisoformat(ordered), "source_file": "a.csv"}
    return tuple(values.get(name) for name in RAW_SCHEMA.names)


def test_late_and_misdated_records_count(spark, tmp_path):
    start = dt.datetime(2024, 3, 1)
    batches = [
        [_record(1, 1, start), _record(2, 2, start + dt.timedelta(days=90), "2099-01-01")],
        [_record(3, 3, start - dt.timedelta(days=60)), _record(1, 1, start)],
        [_record(4, 1, start + dt.timedelta(days=2)), _record(3, 3, start - dt.timedelta(days=60))],
    ]
    feed, names = str(tmp_path / "feed"), ("dedupe", "latest", "daily")
    starts = dict(zip(names, (jobs.start_dedupe, jobs.start_latest_orders, jobs.start_daily_orders)))
    for batch in batches:
        spark.createDataFrame(batch, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        for name, run in starts.items():  # each run restarts from the saved progress
            run(jobs.read_stream(spark, feed), str(tmp_path / name), str(tmp_path / f"{name}-progress")).awaitTermination()
        # After every batch the tables hold one row per order and per day and showroom.
        for name, keys in (("latest", ["order_id"]), ("daily", ["order_date", "showroom_name"])):
            stored = spark.read.parquet(str(tmp_path / name))
            assert stored.count() == stored.select(*keys).distinct().count()
    table = {name: spark.read.parquet(str(tmp_path / name)) for name in names}
    assert _rows(table["dedupe"].select("car_id")) == [(1,), (2,), (3,), (4,)]
    assert _rows(table["latest"].select("order_id", "car_id")) == [(1, 4), (2, 2), (3, 3)]
    assert _rows(table["daily"].select("order_date", "showroom_name", "orders")) == [
        (dt.date(2024, 1, 5), "North", 2), (dt.date(2099, 1, 1), "North", 1)]


def test_each_alert_is_stored_once(spark, tmp_path):
    at = [dt.datetime(2024, 1, 1, 0, minute) for minute in range(10)]
    # Made-up audit rows: an outcome logged twice, an earlier failure that comes later, and a tie that the smaller log_id wins.
    batches = [[(2, 1, "Data Cleaning", at[5], "late"), (3, 1, "Data Cleaning", at[5], "late")],
               [(1, 1, "Data Cleaning", at[5], "first"), (9, 1, "Data Cleaning", at[9], "again"), (8, 2, "Fact Creation", at[7], "boom")]]
    feed, table = str(tmp_path / "feed"), str(tmp_path / "alerts")
    for number, batch in enumerate(batches):
        rows = [(log, run, stage, start, start, "Failed", error, None, None, None) for log, run, stage, start, error in batch]
        spark.createDataFrame(rows, jobs.AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        jobs.start_stage_alerts(jobs.read_stream(spark, feed, jobs.AUDIT_SCHEMA), table, str(tmp_path / "progress")).awaitTermination()
        assert spark.read.parquet(table).count() == number + 1
    assert _rows(spark.read.parquet(table).select("run_id", "process_name", "failed_at", "error_message")) == [
        (1, "Data Cleaning", at[5], "first"), (2, "Fact Creation", at[7], "boom")]


def test_replay_in_slices_gives_all_rows(spark, sf001):
    raw = read_raw(spark, sf001)
    back = spark.read.parquet(replay(raw, "ingested_at", 3))
    assert back.count() == raw.count() and back.exceptAll(raw).count() == 0
    latest = latest_per_key(raw, "order_id", jobs.ORDER_VERSION)
    assert latest.filter(F.col("order_id").isNull()).count() == 0


def test_merge_rewrites_only_blocks_with_replaced_rows(spark, tmp_path):
    table = str(tmp_path / "orders")

    def merge(*rows):
        merge_into(table, spark.createDataFrame(rows, "id bigint, version int, text string"), "id", ["version"], 10)
        return set(spark.read.parquet(table).inputFiles()), _rows(read_merged(spark, table))

    first, _ = merge((1, 1, "a"), (2, 1, "b"), (11, 1, "c"), (None, 1, "d"))
    second, rows = merge((3, 1, "e"), (12, 1, "f"), (12, 2, "g"))
    assert first < second and len(rows) == 6  # new keys leave the stored files alone
    third, rows = merge((1, 2, "h"), (4, 1, "i"), (11, 0, "old"), (13, None, "j"), (None, 2, "k"))
    kept = {f for f in second if "key_block=1/" in f}
    assert kept and kept < third and not any("key_block=0/" in f for f in second & third)
    assert rows == sorted([(1, 2, "h"), (2, 1, "b"), (3, 1, "e"), (4, 1, "i"), (11, 1, "c"), (12, 2, "g"), (13, None, "j"),
                           (None, 2, "k")], key=str)
    assert merge((1, 2, "h"), (4, 1, "i"), (13, None, "j"), (None, 2, "k")) == (third, rows)


def test_long_history_comes_in_as_few_batches_as_a_short_one(spark, tmp_path):
    feed = str(tmp_path / "feed")
    spark.range(60).repartition(30).write.parquet(feed)
    assert files_per_batch(spark, feed, 4) == 8
