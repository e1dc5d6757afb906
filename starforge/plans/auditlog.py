"""Jobs over the stage audit log: durations, failures, run outcomes, restarts and
the watermark for incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.functions import columns as C
from starforge.schemas import STAGES


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/process_log.parquet")


def _seconds(start: str, end: str) -> F.Column:
    return (F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))) / F.lit(1_000_000.0)


def stage_duration_stats_of(log: DataFrame) -> DataFrame:
    secs = F.when(F.col("end_time").isNotNull(), _seconds("start_time", "end_time"))
    return log.groupBy("process_name").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.count_if(F.col("status") == "Failed").alias("failures"),
        F.count_if(F.col("end_time").isNull()).alias("unfinished"),
        F.avg(secs).alias("mean_seconds"), F.max(secs).cast("double").alias("max_seconds"))


def stage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes, failures, unfinished stages and durations per stage."""
    return stage_duration_stats_of(read_log(spark, data_dir))


STAGE_DURATION_STATS_SQL = """
SELECT process_name, count(*) AS outcomes, count_if(status = 'Failed') AS failures,
  count_if(end_time IS NULL) AS unfinished,
  avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS mean_seconds,
  CAST(max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS DOUBLE) AS max_seconds
FROM process_log GROUP BY process_name"""


def failure_error_categories_of(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("status") == "Failed")
            .groupBy("process_name", C.first_line_category("error_message").alias("category"))
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("run_id").alias("runs"),
                 F.max("start_time").alias("last_seen")))


def failure_error_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage failures grouped by a normalised error category."""
    return failure_error_categories_of(read_log(spark, data_dir))


FAILURE_ERROR_CATEGORIES_SQL = """
SELECT process_name,
  trim(regexp_replace(regexp_extract(error_message, '^[^\\r\\n]*'), '[0-9]+', 'N', 'g'), ' \\t') AS category,
  count(*) AS failures, count(DISTINCT run_id) AS runs, max(start_time) AS last_seen
FROM process_log WHERE status = 'Failed' GROUP BY ALL"""


def run_outcomes_by_month_of(log: DataFrame) -> DataFrame:
    runs = log.groupBy("run_id").agg(
        F.min("start_time").alias("first_start"),
        F.max(((F.col("process_name") == "S3 Upload") & (F.col("status") == "Success")).cast("int")).alias("done"),
        F.max((F.col("status") == "Failed").cast("int")).alias("failed"))
    return (runs.groupBy(C.month_start(F.to_date("first_start")).alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("done") == 1).alias("completed"),
                 F.count_if(F.col("failed") == 1).alias("failed")))


def run_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs started, completed and failed per month of their first stage."""
    return run_outcomes_by_month_of(read_log(spark, data_dir))


RUN_OUTCOMES_BY_MONTH_SQL = """
WITH runs AS (
  SELECT run_id, min(start_time) AS first_start,
    max(CASE WHEN process_name = 'S3 Upload' AND status = 'Success' THEN 1 ELSE 0 END) AS done,
    max(CASE WHEN status = 'Failed' THEN 1 ELSE 0 END) AS failed
  FROM process_log GROUP BY run_id)
SELECT CAST(date_trunc('month', first_start) AS DATE) AS month, count(*) AS runs,
  count_if(done = 1) AS completed, count_if(failed = 1) AS failed FROM runs GROUP BY ALL"""


def stage_index(col: str = "process_name") -> F.Column:
    """Position of a stage in run order (0-based); NULL for unknown names."""
    return F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col(col)).cast("int") - 1


def resume_failed_run_of(log: DataFrame) -> DataFrame:
    idx = stage_index()
    idx = F.when(idx >= 0, idx)
    completed = (F.col("status") == "Success") & F.col("end_time").isNotNull()
    per_run = log.groupBy("run_id").agg(
        F.max(F.when(completed, idx)).alias("last_done"),
        F.min(idx).alias("first_logged"),
        F.max(F.when(F.col("status") == "Failed", idx)).alias("last_failed"),
        F.max("start_time").alias("last_start"))
    stages = F.array(*[F.lit(s) for s in STAGES])
    final = len(STAGES) - 1
    resume = F.when(F.col("last_done").isNull(), F.col("first_logged")).otherwise(F.col("last_done") + 1)
    # Guard the lookups: a NULL position must give NULL, never an element of the array.
    def stage_at(position: F.Column) -> F.Column:
        return F.when(position.isNotNull(), F.element_at(stages, position + 1))
    return (per_run.filter(F.col("last_done").isNull() | (F.col("last_done") < final))
            .select("run_id", stage_at(resume).alias("resume_stage"),
                    stage_at(F.col("last_failed")).alias("failed_stage"), "last_start"))


def resume_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unfinished run with the stage its restart resumes at."""
    return resume_failed_run_of(read_log(spark, data_dir))


_STAGE_LIST_SQL = "[" + ", ".join(f"'{s}'" for s in STAGES) + "]"
RESUME_FAILED_RUN_SQL = f"""
WITH l AS (SELECT *, list_position({_STAGE_LIST_SQL}, process_name) - 1 AS idx FROM process_log),
runs AS (
  SELECT run_id,
    max(CASE WHEN status = 'Success' AND end_time IS NOT NULL THEN idx END) AS last_done,
    min(idx) AS first_logged, max(CASE WHEN status = 'Failed' THEN idx END) AS last_failed,
    max(start_time) AS last_start
  FROM l GROUP BY run_id)
SELECT run_id, {_STAGE_LIST_SQL}[coalesce(last_done + 1, first_logged) + 1] AS resume_stage,
  {_STAGE_LIST_SQL}[last_failed + 1] AS failed_stage, last_start
FROM runs WHERE last_done IS NULL OR last_done < {len(STAGES) - 1}"""


def read_watermark(log: DataFrame, stage: str = "Data Reading"):
    """Greatest end time of a successful reading stage; None when there is none."""
    return (log.filter((F.col("process_name") == stage) & (F.col("status") == "Success"))
            .agg(F.max("end_time").alias("w")).first()["w"])


def rows_after(raw: DataFrame, watermark) -> DataFrame:
    """Raw rows landed strictly after the watermark; the literal bound reaches the scan."""
    return raw if watermark is None else raw.filter(F.col("ingested_at") > F.lit(watermark))


INCREMENTAL_EXTRACT_LOAD_SQL = """
SELECT * FROM car_sales_raw WHERE ingested_at > coalesce(
  (SELECT max(end_time) FROM process_log WHERE process_name = 'Data Reading' AND status = 'Success'),
  TIMESTAMP '0001-01-01 00:00:00')"""
