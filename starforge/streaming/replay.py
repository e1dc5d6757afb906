"""Run the streaming jobs over stored tables, replayed in the order in which their rows came."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from starforge.schemas import EXTRACT_COLUMNS, RAW_SCHEMA
from starforge.session import new_run_folder
from starforge.streaming import jobs

SLICES = 4
FILES_PER_BATCH = 4


def replay(table: DataFrame, time: str, slices: int = SLICES, folder: str | None = None) -> str:
    """Write ``table`` to a folder slice by slice, earliest ``time`` first, as a file stream expects it."""
    folder = folder or new_run_folder(table.sparkSession, "replay")
    seconds = F.unix_micros(F.col(time).cast("timestamp"))
    timed = table.withColumn("_at", seconds)
    ends = timed.approxQuantile("_at", [i / slices for i in range(1, slices)], 0.01) or [0.0]
    for low, high in zip([None, *ends], [*ends, None]):
        part = timed if low is None else timed.filter(F.col("_at") > low)
        part = part if high is None else part.filter(F.col("_at") <= high)
        part.drop("_at").write.mode("append").parquet(folder)
    return folder


def files_per_batch(spark: SparkSession, feed: str, slices: int = SLICES) -> int:
    """How many files make up a slice: a long history comes in larger batches, not in more of them."""
    return max(FILES_PER_BATCH, math.ceil(len(spark.read.parquet(feed).inputFiles()) / slices))


def _run(spark: SparkSession, path: str, time: str, schema: StructType | str, start: Callable) -> DataFrame:
    """Replay a stored table through a job until all of it has been processed; returns the job's table."""
    out = new_run_folder(spark, "stream")
    feed = replay(spark.read.parquet(path), time)
    start(jobs.read_stream(spark, feed, schema, files_per_batch(spark, feed)), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all sales extracts, ingested as their objects landed."""
    return _run(spark, f"{data_dir}/landing_files.parquet", "modified_at", jobs.LANDING_SCHEMA,
                jobs.start_landing_ingest).select(*EXTRACT_COLUMNS, "source_file")


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record once, however often it was delivered."""
    return _run(spark, f"{data_dir}/car_sales_raw.parquet", "ingested_at", RAW_SCHEMA, jobs.start_dedupe) \
        .select(*RAW_SCHEMA.names)


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every order after all extracts have streamed in."""
    return _run(spark, f"{data_dir}/car_sales_raw.parquet", "ingested_at", RAW_SCHEMA, jobs.start_latest_orders) \
        .select(*RAW_SCHEMA.names)


def stream_daily_orders_by_showroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day and showroom after all extracts have streamed in."""
    return _run(spark, f"{data_dir}/car_sales_raw.parquet", "ingested_at", RAW_SCHEMA, jobs.start_daily_orders) \
        .select("order_date", "showroom_name", "orders")


def stream_stage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per failed stage of a run after all audit rows have streamed in."""
    return _run(spark, f"{data_dir}/process_log.parquet", "start_time", jobs.AUDIT_SCHEMA, jobs.start_stage_alerts) \
        .select("run_id", "process_name", "failed_at", "error_message")


STREAM_DEDUPE_RECORDS_SQL = "SELECT DISTINCT * FROM car_sales_raw"
STREAM_LATEST_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
  ORDER BY ingested_at DESC, car_id DESC) AS rn FROM car_sales_raw) WHERE rn = 1"""
STREAM_DAILY_ORDERS_BY_SHOWROOM_SQL = """
SELECT order_date, showroom_name, count(DISTINCT order_id) AS orders FROM car_sales_raw
WHERE order_date IS NOT NULL GROUP BY ALL"""
STREAM_STAGE_FAILURES_SQL = """
SELECT run_id, process_name, min(start_time) AS failed_at,
  arg_min(error_message, (start_time, log_id)) AS error_message
FROM process_log WHERE status = 'Failed' GROUP BY ALL"""
