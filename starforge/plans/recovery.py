"""Return quarantined sales to the transformed ones, with the list price of their car model restored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.sizing import materialize, sized
from starforge.plans.sales import (REJECT_CSV_OPTIONS, TRANSFORMED_SALES_SQL, clean, mileage_means, read_raw, reject_loads,
                                   stage_store, transform, transformation_stage, validation_stage)
from starforge.sources.store import LOAD, TableStore

LIST_PRICE = "list_price"


def list_prices(valid: DataFrame) -> DataFrame:
    """(model, list_price): each model's most frequent price above 0; models where several are equally frequent have none.

    A record delivered twice counts once.
    """
    records = valid.filter("price > 0 and model is not null").select("model", "price", "car_id").distinct()
    by_count = records.groupBy("model", "price").agg(F.count(F.lit(1)).alias("records")) \
        .groupBy("model", "records").agg(F.min("price").alias("price"), F.count(F.lit(1)).alias("prices"))
    return by_count.groupBy("model").agg(F.max_by(F.struct("price", "prices"), "records").alias("top")) \
        .filter("top.prices = 1").select("model", F.col("top.price").alias(LIST_PRICE))


def recover_rejects(store: TableStore, valid: DataFrame) -> DataFrame:
    """Move the quarantined rows that have a list price to the stored transformed sales; returns those rows.

    They are cleaned and transformed like all others; ``valid`` sales give the prices and the
    mean mileages. The rows recovered from a load are stored under a number made from all that
    its quarantine held. If a recovery fails before the quarantine is rewritten, the next one
    finds the same number and replaces them, so no row is ever added twice.
    """
    quarantined = reject_loads(store)
    content = F.sum(F.xxhash64(*quarantined.columns).cast("decimal(38,0)"))
    priced = materialize(quarantined.join(sized(list_prices(valid)).for_join(), "model", "left"))
    found = priced.groupBy(LOAD).agg((-1 - F.pmod(content, F.lit(2 ** 62))).cast("bigint").alias("number"),
                                     F.count(LIST_PRICE).alias("recovered")).filter("recovered > 0").collect()
    means = mileage_means(valid)
    for load, number, _ in found:
        rows = priced.filter(F.col(LOAD) == load).drop(LOAD)
        repaired = rows.filter(F.col(LIST_PRICE).isNotNull()).withColumn("price", F.col(LIST_PRICE))
        store.write("transformed", transform(clean(repaired, means=means)), number)
        remaining = rows.filter(F.col(LIST_PRICE).isNull()).select(*quarantined.drop(LOAD).columns)
        store.write("rejects", remaining, load, fmt="csv", **REJECT_CSV_OPTIONS)
    return store.read_loads("transformed").filter(F.col(LOAD).isin([row["number"] for row in found])).drop(LOAD)


def recover_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the transformed sales and the quarantine, then recover the rows whose model has a list price."""
    store, audit = stage_store(spark, "sales-recovery")
    valid = validation_stage(read_raw(spark, data_dir), store, audit)
    transformation_stage(clean(valid), store, audit)
    return recover_rejects(store, valid)


# The rules of the transformed sales, applied to repaired rows; the mean mileages stay those of the valid ones.
RECOVER_REJECTED_SALES_SQL = """
WITH counts AS (
  SELECT model, price, count(DISTINCT car_id) AS n FROM car_sales_raw WHERE price > 0 AND model IS NOT NULL GROUP BY ALL
), prices AS (
  SELECT model, any_value(price) AS list_price FROM counts c
  WHERE n = (SELECT max(n) FROM counts o WHERE o.model = c.model) GROUP BY model HAVING count(*) = 1
), repaired AS (
  SELECT r.* REPLACE (p.list_price AS price) FROM car_sales_raw r JOIN prices p ON r.model = p.model
  WHERE r.price IS NULL OR r.price < 0
)
SELECT * FROM (""" + TRANSFORMED_SALES_SQL.replace("FROM valid v", "FROM repaired v") + ")"
