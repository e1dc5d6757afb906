"""Warehouse tables: Parquet folders partitioned by the load that stored the rows.

A full refresh fills a folder of its own, and readers change over to it in one step
when it is published, so a failed one changes nothing for them. A later load adds a
partition to each table it has rows for. A load that is repeated replaces its own
rejects and facts and leaves all others alone. Earlier builds stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from starforge.operators.sizing import read_if_there

FULL_LOAD = 0
LOAD = "load"


class TableStore:
    """The tables of one build under ``root``; of the last published one if none is named."""

    def __init__(self, spark: SparkSession, root: str, build: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.build = build

    def new_build(self) -> TableStore:
        """An empty set of tables that readers don't see until it is published."""
        return TableStore(self.spark, self.root, f"build-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")

    def publish(self) -> None:
        """Let readers see this build's tables from now on."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(self.build, now)], "build string, published_at timestamp_ntz") \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def published(self) -> str | None:
        """The build that readers see, None before the first one is published."""
        builds = read_if_there(self.spark, f"{self.root}/published")
        return None if builds is None else builds.agg(F.max_by("build", "published_at")).first()[0]

    def current(self) -> TableStore:
        """The tables that readers see now, whatever is published later."""
        return TableStore(self.spark, self.root, self.folder.rpartition("/")[2])

    @property
    def folder(self) -> str:
        build = self.build or self.published()
        if build is None:
            raise FileNotFoundError(f"no tables have been published under {self.root}")
        return f"{self.root}/{build}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame, load: int = FULL_LOAD, fmt: str = "parquet", add: bool = False,
              **options) -> int:
        """Store ``df`` as the rows of one load, in place of what an earlier try of it stored or added to that.

        Returns the number of rows.
It is observed during the write, so no second pass is made.
        """
        seen = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append" if add else "overwrite").format(fmt).options(**options) \
            .save(f"{self.path(table)}/{LOAD}={load}")
        return int(seen.get["rows"])

    def read_loads(self, table: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
        """The rows of a table with the load that stored them in column ``load``."""
        reader = self.spark.read.format(fmt).options(**options)
        return (reader if schema is None else reader.schema(schema)).load(self.path(table)) \
            .withColumn(LOAD, F.col(LOAD).cast("bigint"))

    def read(self, table: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
        return self.read_loads(table, fmt, schema, **options).drop(LOAD)
