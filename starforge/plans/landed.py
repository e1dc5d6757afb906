"""Take the landing area through the whole warehouse build and account for each landed extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.sizing import materialize, sized
from starforge.plans.build import run_build
from starforge.plans.sales import read_rejects
from starforge.schemas import RAW_COLUMNS
from starforge.session import new_run_folder
from starforge.sources.landing import faulty_records, parse_extracts, sales_extracts
from starforge.sources.store import TableStore

COUNTS = ["records", "faulty_records", "rejected_rows", "fact_rows"]


def load_landed(spark: SparkSession, objects: DataFrame, root: str, publish_to: str) -> DataFrame:
    """Build the warehouse at ``root`` from the sales extracts among ``objects``; returns the row counts of each extract.

    Records count as landed when their object did. The text of faulty ones is kept in
    ``faulty_records`` under ``root``; they are loaded all the same, with NULL for what can't be
    read. Fact rows keep their source file, so each object's records are either rejected or
    found again in the stored fact.
    """
    landed = sized(sales_extracts(objects).select(F.col("path").alias("source_file"),
                                                  F.col("modified_at").cast("timestamp_ntz").alias("ingested_at")))
    quarantine = f"{root}/faulty_records"
    faulty_records(objects).write.mode("overwrite").parquet(quarantine)
    raw = materialize(parse_extracts(objects).join(landed.for_join(), "source_file").select(*RAW_COLUMNS))
    run_build(spark, raw, root, publish_to, lineage=["source_file"])
    store = TableStore(spark, f"{root}/warehouse")
    stages = dict(zip(COUNTS, [raw, spark.read.parquet(quarantine), read_rejects(store), store.read("fact_orders")]))
    counted = [landed.df.select("source_file", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS])]
    for name, rows in stages.items():
        found = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("found"))
        counted.append(found.select("source_file", *[(F.col("found") if c == name else F.lit(0).cast("bigint")).alias(c)
                                                     for c in COUNTS]))
    return reduce(DataFrame.unionByName, counted).groupBy("source_file").agg(*[F.sum(c).alias(c) for c in COUNTS])


def load_landing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the landed sales extracts; records, faults, rejects and fact rows of each."""
    root = new_run_folder(spark, "landing-build")
    return load_landed(spark, spark.read.parquet(f"{data_dir}/landing_files.parquet"), root, f"{root}/published")
