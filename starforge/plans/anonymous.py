"""Publish sales without personal data: ages, dates and places become ranges that many customers share.

Sales are divided into classes by cutting one range in two time and again, as long as both
halves keep enough customers. Large classes are cut by counts per age, day and pincode; once a
class is small enough for one task, the task cuts it to the end.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starforge.operators.sizing import Sized, materialize, sized
from starforge.plans.sales import transformed_sales
from starforge.session import new_run_folder
from starforge.sources.files import publish_rows

MIN_CUSTOMERS = 10
#: Classes with more points (distinct values and customer) than this are cut by Spark, smaller ones within a task.
TASK_POINTS = 200_000
#: A class is a block and the sides ("<" or ">") on which it lay in each cut so far.
CLASS = ["block", "path"]
DIMENSIONS = ["age", "day", "pincode"]
RANGES = [f"{d}_{end}" for d in DIMENSIONS for end in ("from", "to")]
COPIED = ["gender", "marital_status", "make", "model", "fuel_type", "color", "price", "discounted_price", "order_status",
          "payment_method"]


def _best_cut(values: np.ndarray, customers: np.ndarray) -> tuple[int, int]:
    """(customers on the smaller side, last value of the lower side) of the most even cut of a class.

    A customer with sales on both sides counts on both. ``customers`` are numbers from 0 on, -1 for none.
    """
    known = customers >= 0
    who, at = np.unique(customers[known], return_inverse=True)
    least = np.full(len(who), np.iinfo(np.int64).max)
    most = np.full(len(who), np.iinfo(np.int64).min)
    np.minimum.at(least, at, values[known])
    np.maximum.at(most, at, values[known])
    places = np.unique(np.concatenate([least, most]))
    below = np.searchsorted(np.sort(least), places, side="right")
    above = len(who) - np.searchsorted(np.sort(most), places, side="right")
    smaller = np.minimum(below, above)
    best = int(smaller.argmax()) if len(places) else 0
    return (int(smaller[best]), int(places[best])) if len(places) else (0, 0)


def cut_to_the_end(points: np.ndarray, customers: np.ndarray, min_customers: int) -> np.ndarray:
    """The class number of each point (one column per dimension) once no class can be cut any further."""
    classes, todo, done = np.zeros(len(points), np.int64), [np.arange(len(points))], 0
    while todo:
        own = todo.pop()
        (smaller, value), dimension = max((_best_cut(points[own, d], customers[own]), d) for d in range(points.shape[1]))
        if smaller >= min_customers:
            lower = points[own, dimension] <= value
            todo += [own[lower], own[~lower]]
        else:
            classes[own] = done
            done += 1
    return classes


def _finished(min_customers: int):
    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        points, customers = rows[DIMENSIONS].to_numpy(np.int64), pd.factorize(rows["customer"])[0]
        frame = rows[["block", *DIMENSIONS]].copy()
        groups = frame.groupby(cut_to_the_end(points, customers, min_customers))
        for d in DIMENSIONS:
            frame[f"{d}_from"], frame[f"{d}_to"] = groups[d].transform("min"), groups[d].transform("max")
        # Only a block that was never cut can have too few customers; it is withheld.
        return frame.drop_duplicates(["block", *DIMENSIONS]) if customers.max() + 1 >= min_customers else frame[:0]
    return finish


def _large_classes(points: DataFrame, min_customers: int, task_points: int) -> DataFrame:
    """(class, cut): classes with more than ``task_points`` points, and their most even cut that surely leaves enough customers.

    Customers are dealt by hash over 64 bits, and a side with enough bits set has enough customers. So only counts per
    value are shuffled, not the points. The cut is NULL where no side can be shown to have enough customers in this way.
    """
    bit = F.when(F.col("customer").isNotNull(), F.expr("shiftleft(1L, cast(pmod(xxhash64(customer), 64) as int))"))
    places = F.array(*[F.struct(F.lit(i).alias("dimension"), F.col(d).alias("value")) for i, d in enumerate(DIMENSIONS)])
    values = points.select(*CLASS, bit.alias("bits"), F.inline(places)).groupBy(*CLASS, "dimension", "value") \
        .agg(F.count(F.lit(1)).alias("points"), F.coalesce(F.bit_or("bits"), F.lit(0)).alias("bits"))
    whole = Window.partitionBy(*CLASS, "dimension")
    lower = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    upper = whole.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    sides = values.select(*CLASS, "dimension", "value", F.sum("points").over(whole).alias("all"), F.sum("points").over(lower).alias("below"),
                          F.bit_count(F.bit_or("bits").over(lower)).alias("customers_below"),
                          F.bit_count(F.bit_or("bits").over(upper)).alias("customers_above")).filter(F.col("all") > task_points)
    sure = F.least("customers_below", F.coalesce("customers_above", F.lit(0))) >= min_customers
    evenness = F.struct(F.least(F.col("below"), F.col("all") - F.col("below")), "dimension", "value")
    return sides.groupBy(*CLASS).agg(F.max_by(F.struct("dimension", "value"), F.when(sure, evenness)).alias("cut"))


def _cuts(large: DataFrame, min_customers: int) -> DataFrame:
    """(class, cut): the most even cut of each class that leaves enough customers on both sides, by all its customers."""
    customers = large.filter("customer is not null").groupBy(*CLASS, "customer").agg(
        *[f(d).alias(f"{d}_{f.__name__}") for d in DIMENSIONS for f in (F.min, F.max)])
    ends = [F.struct(F.lit(i).alias("dimension"), F.col(f"{d}_{end}").alias("value"), F.lit(int(end == "min")).alias("begin"),
                     F.lit(int(end == "max")).alias("finish")) for i, d in enumerate(DIMENSIONS) for end in ("min", "max")]
    # One row per value, so a window holds no more rows than there are ages, days or pincodes.
    values = customers.select(*CLASS, F.inline(F.array(*ends))).groupBy(*CLASS, "dimension", "value") \
        .agg(F.sum("begin").alias("begin"), F.sum("finish").alias("finish"))
    whole = Window.partitionBy(*CLASS, "dimension")
    below = F.sum("begin").over(whole.orderBy("value"))
    above = F.sum("finish").over(whole) - F.sum("finish").over(whole.orderBy("value"))
    return values.withColumn("smaller", F.least(below, above)).filter(F.col("smaller") >= min_customers) \
        .groupBy(*CLASS).agg(F.max_by(F.struct("dimension", "value"), F.struct("smaller", "dimension", "value")).alias("cut"))


def _cut(points: DataFrame, cuts: Sized, how: str) -> DataFrame:
    """The points with the class that they have after the cuts."""
    value = F.element_at(F.array(*DIMENSIONS), F.col("cut.dimension") + 1)
    side = F.when(value <= F.col("cut.value"), "<").when(value > F.col("cut.value"), ">").otherwise("")
    return points.join(cuts.for_join(), CLASS, how).withColumn("path", F.concat("path", side)).drop("cut")


def _cells(points: DataFrame, min_customers: int, task_points: int) -> DataFrame:
    """The ranges that stand for each combination of block, age, day and pincode; none for blocks with too few customers.

    The points are stored once. Their classes follow from the cuts, which are few, so no cut moves or stores them again.
    """
    small = rest = points.withColumn("path", F.lit(""))
    finished = []
    while True:
        cuts = sized(_large_classes(rest, min_customers, task_points))
        if not cuts.rows:
            break
        unsure = sized(cuts.df.filter("cut is null").select(*CLASS))
        if unsure.rows:
            hard = rest.join(unsure.for_join(), CLASS, "left_semi")
            exact = sized(_cuts(hard, min_customers))
            whole = hard.join(exact.for_join(), CLASS, "left_anti")
            ranges = sized(whole.groupBy(*CLASS).agg(
                F.count_distinct("customer").alias("customers"),
                *[f(d).alias(f"{d}_{end}") for d in DIMENSIONS for f, end in ((F.min, "from"), (F.max, "to"))]))
            finished.append(whole.select(*CLASS, *DIMENSIONS).distinct()
                            .join(ranges.for_join().filter(F.col("customers") >= min_customers), CLASS)
                            .select("block", *DIMENSIONS, *RANGES))
            small = small.join(ranges.for_join().select(*CLASS), CLASS, "left_anti")
            cuts = sized(cuts.df.filter("cut is not null").unionByName(exact.df))
        small, rest = _cut(small, cuts, "left"), _cut(rest, cuts, "inner")
    schema = ", ".join(["block string", *[f"{c} bigint" for c in [*DIMENSIONS, *RANGES]]])
    return reduce(DataFrame.unionByName, finished, small.groupBy(*CLASS).applyInPandas(_finished(min_customers), schema))


def anonymous_sales(transformed: DataFrame, min_customers: int = MIN_CUSTOMERS, task_points: int = TASK_POINTS) -> DataFrame:
    """Sales with ranges for age, order date and pincode, each shared by at least ``min_customers`` customers.

    Only sales of equal gender and marital status, with or without a date and a pincode alike, are
    put in one class. Such blocks with too few customers are withheld. No class could be cut in two
    with enough customers in both parts. Customers are told apart by phone; sales without a phone
    are published but count for no customer.
    """
    place: dict[str, Column] = {"age": F.col("customer_age"), "day": F.unix_date("order_date"), "pincode": F.col("showroom_pincode")}
    block = F.to_json(F.struct("gender", "marital_status", *[v.isNull().alias(d) for d, v in place.items()]))
    rows = transformed.select("customer_phone", *COPIED, block.alias("block"),
                              *[F.coalesce(v, F.lit(0)).cast("bigint").alias(d) for d, v in place.items()])
    points = materialize(rows.select("block", *DIMENSIONS, F.col("customer_phone").alias("customer")).distinct())
    cells = sized(_cells(points, min_customers, task_points))
    known = {d: ~F.get_json_object("block", f"$.{d}").cast("boolean") for d in DIMENSIONS}
    shown = {r: F.when(known[r.partition("_")[0]], F.col(r).cast("int")) for r in RANGES}
    return rows.join(cells.for_join(), ["block", *DIMENSIONS]).select(
        shown["age_from"].alias("age_from"), shown["age_to"].alias("age_to"),
        F.date_from_unix_date(shown["day_from"]).alias("ordered_from"), F.date_from_unix_date(shown["day_to"]).alias("ordered_to"),
        shown["pincode_from"].alias("pincode_from"), shown["pincode_to"].alias("pincode_to"), *COPIED)


def publish_anonymous_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transformed sales for outside analysis, without anything that points to a customer."""
    published, _ = publish_rows(anonymous_sales(transformed_sales(spark, data_dir, mileage=False)),
                                f"{new_run_folder(spark, 'anonymous-sales')}/published")
    return published
