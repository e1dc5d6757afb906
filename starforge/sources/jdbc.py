"""Database tables through Spark's JDBC source: parallel range reads, appends and
full refreshes that keep the table definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A whole table in one partition: for small tables only."""
    return spark.read.jdbc(url, table, properties=properties or {})


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Least and greatest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``parts`` ranges that cover every row once.

    The first range is open below and also takes NULLs; the last is open above,
    so rows outside [lower, upper] (inserted after the bounds were read) are
    still read exactly once.
    """
    parts = max(1, min(parts, upper - lower + 1))
    step = (upper - lower + 1) / parts
    cuts = [lower + int(round(step * i)) for i in range(1, parts)]
    preds = []
    for i in range(parts):
        lo = cuts[i - 1] if i else None
        hi = cuts[i] if i < parts - 1 else None
        if lo is None and hi is None:
            preds.append("1=1")
        elif lo is None:
            preds.append(f"{column} < {hi} OR {column} IS NULL")
        elif hi is None:
            preds.append(f"{column} >= {lo}")
        else:
            preds.append(f"{column} >= {lo} AND {column} < {hi}")
    return preds


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str, parts: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """A whole table read in ``parts`` parallel ranges of a numeric column.

    The result does not depend on ``parts``: the ranges partition the column's
    domain, NULLs included.
    """
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return read_table(spark, url, table, properties)
    return spark.read.jdbc(url, table, predicates=range_predicates(column, int(lo), int(hi), parts),
                           properties=properties or {})


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to an existing table (or create it on first use)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def full_refresh(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a table's rows while keeping its definition (TRUNCATE, then insert)."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties or {})
