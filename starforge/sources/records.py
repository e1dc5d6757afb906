"""Records of large CSV files, read by many tasks although quoted fields may hold line breaks.

A line ends a record if the quotes before it are even in number. Every task counts the
quotes of its own part of a file; the counts, one per part, tell how many stand before
each part, and with that every task knows where records begin in its part. A record that
goes on in the next part is put together at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.operators.sizing import materialize, sized


def _joined(pieces: str, order: str) -> F.Column:
    rows = F.array_sort(F.collect_list(F.struct(order, pieces)))
    return F.array_join(F.transform(rows, lambda row: row[pieces]), "\n")


def csv_records(spark: SparkSession, paths: list[str] | str, listing: dict[str, str] | None = None) -> DataFrame:
    """(path, record): the text of every data record of the CSV files, without headers and blank lines.

    Records end with LF or CRLF outside quotes; line breaks inside quotes stay as they are.
    """
    text = spark.read.options(**(listing or {})).option("lineSep", "\n").text(paths)
    lines = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
                        F.monotonically_increasing_id().alias("place"), "value",
                        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "part").agg(F.sum("quotes").alias("quotes")) \
        .select("path", "part", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))

    so_far = Window.partitionBy("path", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    begins = (F.col("before") + F.sum("quotes").over(so_far) - F.col("quotes")) % 2 == 0
    found = lines.join(sized(parts).for_join(), ["path", "part"]).withColumn("begins", begins) \
        .withColumn("record", F.last(F.when(F.col("begins"), F.col("place")), ignorenulls=True).over(so_far)) \
        .withColumn("header", (F.col("part") == 0) & F.col("record").eqNullSafe(F.first("place").over(so_far)))
    # Lines without a record go on with one that began in an earlier part.
    pieces = materialize(found.groupBy("path", "part", "record").agg(_joined("value", "place").alias("text"),
                                                                     F.max("header").alias("header")))
    owner = pieces.groupBy("path", "part").agg(F.max("record").alias("last")) \
        .select("path", "part", F.last("last", ignorenulls=True).over(earlier).alias("owner"))
    rests = materialize(pieces.filter("record is null").drop("record").join(owner, ["path", "part"])
                        .select("path", "part", F.col("owner").alias("record"), "text", "header"))
    cut = sized(rests.select("path", "record").distinct()).for_join()
    whole = pieces.filter("record is not null").join(cut, ["path", "record"], "left_anti")
    mended = pieces.join(cut, ["path", "record"], "left_semi").unionByName(rests).groupBy("path", "record") \
        .agg(_joined("text", "part").alias("text"), F.max("header").alias("header"))
    records = whole.select("path", "text", "header").unionByName(mended.select("path", "text", "header"))
    return records.filter(~F.col("header")).select("path", F.regexp_replace("text", r"\r\z", "").alias("record")).filter("record <> ''")
