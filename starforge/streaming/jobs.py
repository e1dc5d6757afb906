"""Structured Streaming jobs over the extract stream, the landing area and the audit log.

Every job keeps its progress in a checkpoint folder, so a stop and restart
neither loses nor repeats input. After each batch the job's table holds its result:
one row per order, per day and showroom, or per alert. Only the partitions in which a batch
changes rows are rewritten, records may come however late, and a batch that is replayed
after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starforge.operators.merge import merge_into, replace_partitions
from starforge.operators.sizing import materialize, sized
from starforge.schemas import RAW_SCHEMA
from starforge.sources.landing import parse_extracts

LANDING_SCHEMA = "path string, modified_at timestamp_ntz, content string"
AUDIT_SCHEMA = ("log_id bigint, run_id bigint, process_name string, start_time timestamp_ntz, "
                "end_time timestamp_ntz, status string, error_message string, file_name string, "
                "records_processed bigint, remarks string")
ORDER_VERSION = ["ingested_at", "car_id"]
# Run ids are milliseconds since 1970, so a block holds the runs of about a month.
RUNS_PER_BLOCK = 1 << 31
# Tasks that bring together the new records of one landing month.
PARTS_PER_MONTH = 16


def read_stream(spark: SparkSession, folder: str, schema: StructType | str = RAW_SCHEMA,
                files_per_batch: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files in ``folder``, older files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(stream: DataFrame, table: str, checkpoint: str, available_now: bool,
           each: Callable[[DataFrame], DataFrame] | None = None, partition: str | None = None) -> StreamingQuery:
    """Append the stream, or what ``each`` makes of a batch, to ``table``.

    ``available_now`` processes what has arrived, in batches, then stops;
    otherwise the query keeps running until stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if each:
        def write(batch: DataFrame, _: int) -> None:
            rows = each(batch)
            if partition:
                rows.write.mode("append").partitionBy(partition).parquet(table)
            else:
                rows.write.mode("append").parquet(table)
        writer = writer.foreachBatch(write)
    else:
        writer = writer.format("parquet").option("path", table)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _start_merge(stream: DataFrame, checkpoint: str, available_now: bool, merge: Callable[[DataFrame], None]) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: merge(batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_landing_ingest(objects: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the parsed rows of newly landed sales extracts (exactly once per object)."""
    return _start(parse_extracts(objects), table, checkpoint, available_now)


def start_dedupe(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each record (car_id) the first time it arrives.

    Copies of a record share its landing time, so a batch is compared only with
    the stored records of its own landing months, however old these are.
    """
    session = stream.sparkSession
    schema = StructType(stream.schema.fields).add("landed_in", "string")
    session.createDataFrame([], schema).write.mode("append").parquet(table)

    def new_records(batch: DataFrame) -> DataFrame:
        keys = ["landed_in", "car_id"]
        rows = batch.withColumn("landed_in", F.date_format("ingested_at", "yyyy-MM"))
        months = [row[0] for row in rows.select("landed_in").distinct().collect()]
        stored = batch.sparkSession.read.schema(schema).parquet(table).filter(F.col("landed_in").isin(months))
        # Whole records move once, to where they are stored; what has been seen is found by the ids alone.
        seen = sized(rows.select(*keys).join(stored.select(*keys), keys, "left_semi").distinct())
        return rows.join(seen.for_join(), keys, "left_anti").withColumn("_part", F.pmod(F.xxhash64("car_id"), F.lit(PARTS_PER_MONTH))) \
            .repartition("landed_in", "_part").dropDuplicates(["landed_in", "_part", "car_id"]).drop("_part")

    return _start(stream, table, checkpoint, available_now, new_records, "landed_in")


def start_latest_orders(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the orders table: later landing, then greater car_id, wins."""
    return _start_merge(stream, checkpoint, available_now, lambda batch: merge_into(table, batch, "order_id", ORDER_VERSION))


def start_daily_orders(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the distinct orders per day and showroom up to date, late ones included.

    Which orders have been counted is remembered beside the counts, so a correction or redelivery
    adds none. Each batch recounts the months that it has orders of.
    """
    seen = f"{table.rstrip('/')}-orders"

    def count(batch: DataFrame) -> None:
        orders = materialize(batch.filter("order_date is not null").select("order_date", "showroom_name", "order_id").distinct()
                             .withColumn("month", F.date_format("order_date", "yyyy-MM")))
        orders.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(seen)
        months = [row[0] for row in orders.select("month").distinct().collect()]
        known = batch.sparkSession.read.schema(orders.schema).parquet(seen).filter(F.col("month").isin(months))
        counts = known.groupBy("month", "order_date", "showroom_name").agg(F.count_distinct("order_id").alias("orders"))
        replace_partitions(counts, table, "month", months)

    return _start_merge(stream, checkpoint, available_now, count)


def start_stage_alerts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep one alert per failed (run, stage): its earliest failure, least log_id on ties."""
    def alert(batch: DataFrame) -> None:
        merge_into(table, batch.select("run_id", "process_name", F.col("start_time").alias("failed_at"), "error_message", "log_id"),
                   ["run_id", "process_name"], [-F.unix_micros(F.col("failed_at").cast("timestamp")), -F.col("log_id")],
                   RUNS_PER_BLOCK)

    return _start_merge(stream.filter("status = 'Failed'"), checkpoint, available_now, alert)
