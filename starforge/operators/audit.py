"""Append-only audit log of stage outcomes."""

from __future__ import annotations

import contextlib
import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import STAGES

AUDIT_SCHEMA = ("log_id bigint, run_id bigint, process_name string, start_time timestamp_ntz, "
                "end_time timestamp_ntz, status string, error_message string, file_name string, "
                "records_processed bigint, remarks string")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class StageOutcome:
    def __init__(self, name: str):
        self.name = name
        self.records: int | None = None
        self.file_name: str | None = None
        self.remarks: str | None = None
        self.end_time: dt.datetime | None = None  # by default the time when the stage ended


class AuditLog:
    """Stage outcomes of one run, appended to ``path`` as they happen.

    ``run_id`` is taken from the clock, so ids of later runs are greater;
    ``log_id`` is unique and increases with the stage start within a run.
    """

    def __init__(self, spark: SparkSession, path: str, run_id: int | None = None):
        self.spark = spark
        self.path = path
        self.run_id = run_id if run_id is not None else int(time.time() * 1000)
        self.rows: list[tuple] = []
        self._seq = 0

    def _append(self, row: tuple) -> None:
        self.rows.append(row)
        self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    @contextlib.contextmanager
    def stage(self, name: str, file_name: str | None = None):
        """Run a stage: log Success with its row count, or Failed with the error and re-raise."""
        outcome = StageOutcome(name)
        outcome.file_name = file_name
        start = _now()
        self._seq += 1
        log_id = self.run_id * 100 + self._seq
        try:
            yield outcome
        except Exception as exc:
            self._append((log_id, self.run_id, name, start, _now(), "Failed",
                          f"{type(exc).__name__}: {exc}", outcome.file_name, None, outcome.remarks))
            raise
        self._append((log_id, self.run_id, name, start, outcome.end_time or _now(), "Success", None,
                      outcome.file_name, outcome.records, outcome.remarks))

    def outcomes(self) -> DataFrame:
        """This run's rows, in stage order."""
        order = {s: i for i, s in enumerate(STAGES)}
        rows = sorted(self.rows, key=lambda r: (order.get(r[2], 99), r[0]))
        return self.spark.createDataFrame(rows, AUDIT_SCHEMA)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
