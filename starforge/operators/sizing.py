"""Materialisation with measured size: broadcast a side only when its size is proven.

A derived table (an aggregate, a dimension) is written once as Parquet under
the session's shared checkpoint folder and read back: lineage is cut, a lost
executor cannot change it, and its exact row count and text bytes are observed
during that same write, so proving it small costs no extra pass.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from starforge.session import checkpoint_dir

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
def broadcast_limit_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get("starforge.broadcast.maxBytes", str(DEFAULT_BROADCAST_BYTES)))


class Sized:
    """A materialised DataFrame with its exact row count and byte size."""

    def __init__(self, df: DataFrame, rows: int, size_bytes: int):
        self.df = df
        self.rows = rows
        self.size_bytes = size_bytes

    def small(self) -> bool:
        return self.size_bytes <= broadcast_limit_bytes(self.df.sparkSession)

    def for_join(self) -> DataFrame:
        """The frame hinted for broadcast when its measured size is small, else as is."""
        return F.broadcast(self.df) if self.small() else self.df


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes: text and binary by their length, collections and structs by what they hold."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, T.StructType):
        return sum((_value_bytes(value.getField(f.name), f.dataType) for f in kind.fields), F.lit(8))
    if isinstance(kind, T.MapType):
        return _value_bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + _value_bytes(F.map_values(value), T.ArrayType(kind.valueType))
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.MapType, T.ArrayType)):
            held = F.aggregate(value, F.lit(0).cast("bigint"), lambda seen, x: seen + _value_bytes(x, kind.elementType).cast("bigint"))
        else:
            held = F.size(value) * 8
        return 8 + F.coalesce(held, F.lit(0))
    return F.lit(8)


def _size_expr(df: DataFrame) -> Column:
    return sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(8)).cast("bigint")


def materialize_table(df: DataFrame, name: str = "table") -> tuple[DataFrame, int, int]:
    """Write ``df`` under the shared checkpoint folder, read it back; returns (df, rows, bytes)."""
    table, stats = materialize_grouped(df, None, name)
    return table, stats[None][0], stats[None][1]


def materialize_grouped(df: DataFrame, group_col: str | None, name: str = "table",
                        groups: list | None = None) -> tuple[DataFrame, dict]:
    """Write ``df`` once and observe rows and bytes per value of ``group_col``.

    ``groups`` lists the values to observe (the observation is a fixed set of
    aggregates, one pair per value). Returns the table read back and
    ``{value: (rows, bytes)}``; with no ``group_col`` the key is None.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/starforge-materialized/{name}-{uuid.uuid4().hex}"
    obs = Observation(f"materialize_{uuid.uuid4().hex[:8]}")
    size = _size_expr(df)
    keys = [None] if group_col is None else list(groups or [])
    aggs = []
    for i, g in enumerate(keys):
        hit = F.lit(True) if g is None else (F.col(group_col) == F.lit(g))
        aggs += [F.count_if(hit).alias(f"r{i}"), F.coalesce(F.sum(F.when(hit, size)), F.lit(0)).alias(f"b{i}")]
    df.observe(obs, *aggs).write.parquet(path)
    stats = obs.get
    return spark.read.parquet(path), {g: (int(stats[f"r{i}"]), int(stats[f"b{i}"])) for i, g in enumerate(keys)}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and cut its lineage."""
    return materialize_table(df)[0]


def sized(df: DataFrame) -> Sized:
    """Materialise a derived table and measure it in the same pass."""
    table, rows, size = materialize_table(df)
    return Sized(table, rows, size)


def measured(df: DataFrame) -> Sized:
    """A stored table with its size, taken in a pass of its own; nothing is written."""
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_size_expr(df)), F.lit(0))).first()
    return Sized(df, rows, size)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if nothing has been stored there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without files
            raise
        return None
