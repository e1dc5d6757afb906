"""Synthetic and dirtied sales data at cluster scale.

All draws come from hashes of (seed, row id, column), so the output depends
only on the seed and the input, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.functions import draws as D
from starforge.functions.columns import derive_email
from starforge.operators.keys import assign_dense_keys
from starforge.operators.sizing import Sized
from starforge.plans.sales import read_raw
from starforge.schemas import RAW_COLUMNS, RAW_SCHEMA

# Columns an extract leaves blank at random, and the blank-or-null rate (two in 33 each).
MISSING_COLUMNS = ["color", "commission_obtained", "sales_rep_experience_years", "customer_age",
                   "payment_method", "warranty_period"]
MISSING_RATE = 4 / 33


def inject_missing_of(df: DataFrame, seed: int, rate: float = MISSING_RATE,
                      columns: list[str] = MISSING_COLUMNS, row_id: str = "car_id") -> DataFrame:
    """Set each value of ``columns`` to NULL with probability ``rate``, independently."""
    return df.withColumns({
        c: F.when(D.uniform(seed, row_id, F.lit(c)) >= F.lit(rate), F.col(c)) for c in columns})


def inject_missing(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Raw sales with extra missing values at the extract's rate, reproducible from the seed."""
    return inject_missing_of(read_raw(spark, data_dir), seed)


def assign_round_robin(members: DataFrame, member_cols: list[str], groups: DataFrame, group_col: str,
                       seed: int) -> DataFrame:
    """Deal members over groups in a seeded shuffled order: member i gets group i mod m.

    Positions come from dense keys over (hash, member), so the deal is the
    same under any partitioning; group counts differ by at most one.
    """
    shuffled = members.select(*member_cols).distinct().withColumn("_h", D.hash_long(seed, *member_cols))
    positions = assign_dense_keys(shuffled, ["_h", *member_cols], "_pos")
    slots = assign_dense_keys(groups.select(group_col).distinct(), [group_col], "_slot")
    m = slots.rows
    if m == 0:
        return positions.df.select(*member_cols, F.lit(None).cast("string").alias(group_col))
    dealt = positions.df.withColumn("_slot", F.pmod(F.col("_pos") - 1, F.lit(m)) + 1)
    return dealt.join(slots.for_join(), "_slot").select(*member_cols, group_col)


def assign_reps_round_robin(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sales reps dealt evenly over showrooms in a seeded shuffled order."""
    raw = read_raw(spark, data_dir)
    reps = raw.filter(F.col("sales_rep_name").isNotNull())
    rooms = raw.filter(F.col("showroom_name").isNotNull())
    return assign_round_robin(reps, ["sales_rep_name", "sales_rep_phone"], rooms, "showroom_name", seed)


# Columns with few values, drawn as often as the existing sales have them.
CATEGORIES = ["color", "order_status", "payment_method", "warranty_period", "customer_gender", "customer_marital_status"]
# What people are drawn from where no sales exist to follow.
GENDERS = ["Male", "Female"]
MARITAL = ["Single", "Married"]


def _pick(values: list[str], seed: int, *parts) -> F.Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (D.below(seed, len(values), *parts) + 1).cast("int"))


def category_draws(raw: DataFrame, seed: int, row_id: str, columns: list[str] = CATEGORIES) -> dict[str, F.Column]:
    """For each column an expression that draws a value with the share it has in ``raw``.

    NULL is drawn like any value, except in columns that ``inject_missing_of`` blanks afterwards.
    All shares come from one aggregate; its rows are the values of a few categories.
    """
    values = ", ".join(f"'{c}', CAST({c} AS STRING)" for c in columns)
    counted = raw.selectExpr(f"stack({len(columns)}, {values}) AS (name, value)").groupBy("name", "value").count() \
        .orderBy("name", F.col("value").asc_nulls_first()).collect()
    draws = {}
    for column in columns:
        shares = [(r["value"], r["count"]) for r in counted
                  if r["name"] == column and (r["value"] is not None or column not in MISSING_COLUMNS)]
        place = D.uniform(seed, row_id, F.lit(column)) * sum(n for _, n in shares)
        drawn, passed = F.lit(None).cast("string"), 0
        # From the last value to the first, so that the first limit above the draw decides.
        limits = []
        for value, n in shares:
            passed += n
            limits.append((value, passed))
        for value, limit in reversed(limits):
            drawn = F.when(place < limit, F.lit(value).cast("string")).otherwise(drawn)
        draws[column] = drawn.cast(RAW_SCHEMA[column].dataType)
    return draws


def with_people(rows: DataFrame, id_col: str, firsts: Sized, lasts: Sized, seed: int,
                country_code: str = "+1") -> DataFrame:
    """Add a person to each row: unique lower-case name and phone, address, gender, status.

    ``firsts`` (first, _f) and ``lasts`` (last, _l) are word lists keyed 1..n.
    A row's id picks a (first, last) pair by position, and every pass over all
    pairs adds a base-36 generation suffix, so names are unique; the phone
    encodes the id. The word lists are joined by key, broadcast when their
    measured size allows.
    """
    if not firsts.rows or not lasts.rows:
        raise ValueError("word lists must not be empty")
    pairs = firsts.rows * lasts.rows
    i = F.col(id_col)
    keyed = rows.withColumns({
        "_f": F.pmod(i, F.lit(firsts.rows)) + 1,
        "_l": F.pmod(F.floor(i / firsts.rows), F.lit(lasts.rows)) + 1,
        "_g": F.floor(i / pairs)})
    named = keyed.join(firsts.for_join(), "_f").join(lasts.for_join(), "_l")
    suffix = F.when(F.col("_g") > 0, F.concat(F.lit(" "), F.lower(F.conv(F.col("_g").cast("string"), 10, 36))))
    name = F.lower(F.concat(F.col("first"), F.lit(" "), F.col("last"), F.coalesce(suffix, F.lit(""))))
    return named.withColumns({
        "customer_name": name,
        "customer_email": derive_email(name),
        "customer_phone": F.format_string(f"{country_code}-555-%010d", i),
        "customer_address": F.format_string("%d Synthetic Street,\nUnit %d",
                                            D.below(seed, 999, i, F.lit("street")) + 1, i),
        "customer_gender": _pick(GENDERS, seed, i, F.lit("gender")),
        "customer_marital_status": _pick(MARITAL, seed, i, F.lit("marital")),
    }).drop("_f", "_l", "_g", "first", "last")


def generate_sales_of(raw: DataFrame, n: int, seed: int, first_order_id: int | None = None,
                      first_car_id: int | None = None) -> DataFrame:
    """``n`` synthetic raw sales from the catalogues of ``raw``.

    Cars (with list price and mileage) and reps (with their showroom) are the
    distinct tuples of ``raw``, numbered densely and drawn by hash; each row
    gets a new customer, dates a common lag apart, a discount, sequential
    order and car ids, a unique vin and the extract's missing values.
    """
    spark = raw.sparkSession
    cars = assign_dense_keys(
        raw.filter(F.col("model").isNotNull() & F.col("price").isNotNull() & (F.col("price") >= 0))
        .select("make", "model", "engine_type", "mileage", "fuel_type", "price").distinct(),
        ["make", "model", "engine_type", "mileage", "fuel_type", "price"], "_car")
    rep_cols = ["sales_rep_name", "sales_rep_phone", "sales_rep_email", "sales_rep_department",
                "showroom_name", "showroom_address", "showroom_pincode", "showroom_phone"]
    reps = assign_dense_keys(raw.filter(F.col("sales_rep_name").isNotNull()).select(*rep_cols).distinct(),
                             rep_cols, "_rep")
    words = raw.select(F.split(F.lower(F.trim("customer_name")), " +").alias("w")).filter(F.size("w") >= 2)
    firsts = assign_dense_keys(words.select(F.col("w")[0].alias("first")).distinct(), ["first"], "_f")
    lasts = assign_dense_keys(words.select(F.col("w")[1].alias("last")).distinct(), ["last"], "_l")
    if min(cars.rows, reps.rows, firsts.rows, lasts.rows) == 0:
        raise ValueError("the input has no cars, reps or customer names to draw from")
    bounds = raw.agg(F.max("order_id").alias("o"), F.max("car_id").alias("c")).first()
    order0 = first_order_id if first_order_id is not None else (bounds["o"] or 0) + 1
    car0 = first_car_id if first_car_id is not None else (bounds["c"] or 0) + 1

    ids = spark.range(n).withColumnRenamed("id", "_i")
    lag = 10 + D.below(seed, 81, "_i", F.lit("lag"))
    year = F.date_add(F.lit("2022-01-01").cast("date"), D.below(seed, 1097, "_i", F.lit("year")).cast("int"))
    rows = (ids.withColumns({
        "_car": D.below(seed, cars.rows, "_i", F.lit("car")) + 1,
        "_rep": D.below(seed, reps.rows, "_i", F.lit("rep")) + 1,
        "_lag": lag.cast("int"), "year": year})
        .join(cars.for_join(), "_car").join(reps.for_join(), "_rep"))
    rows = with_people(rows, "_i", firsts, lasts, seed).withColumns(category_draws(raw, seed, "_i"))
    discount = F.when(D.uniform(seed, "_i", F.lit("nodisc")) < 4 / 33, F.lit(0.0)).otherwise(
        F.round(F.col("price") * (1 - (5 + D.below(seed, 21, "_i", F.lit("disc"))) / 100.0), 2))
    order_id = F.lit(order0) + F.col("_i")
    car_id = F.lit(car0) + F.col("_i")
    out = rows.select(
        car_id.alias("car_id"), "make", "model", "year", "color",
        "price", discount.cast("float").alias("discounted_price"),
        F.concat_ws("-", F.md5(F.concat_ws(":", F.lit(seed), F.col("_i").cast("string"))),
                    car_id.cast("string"), order_id.cast("string")).alias("vin"),
        "engine_type", "mileage", "fuel_type", order_id.alias("order_id"),
        F.date_add("year", F.col("_lag")).alias("order_date"),
        F.date_add("year", F.col("_lag") * 2).alias("delivery_date"),
        "showroom_name", "showroom_address", "showroom_pincode", "showroom_phone",
        "sales_rep_name", "sales_rep_phone", "sales_rep_email",
        ((2 + D.below(seed, 9, "_i", F.lit("comm"))) / 100.0).cast("float").alias("commission_obtained"),
        "sales_rep_department", (1 + D.below(seed, 20, "_i", F.lit("exp"))).cast("int").alias("sales_rep_experience_years"),
        "customer_name", (18 + D.below(seed, 63, "_i", F.lit("age"))).cast("int").alias("customer_age"),
        "customer_email", "customer_phone", "customer_address", "customer_gender", "customer_marital_status",
        F.col("price").alias("order_amount"),
        "order_status", "payment_method", "warranty_period",
        F.concat(F.lit("synthetic/"), F.date_format(F.date_add("year", F.col("_lag") * 2), "yyyy-MM-dd"),
                 F.lit("/extract.csv")).alias("source_file"),
        F.date_add("year", F.col("_lag") * 2).cast("timestamp_ntz").alias("ingested_at"),
        F.col("_i").alias("_row"))
    dirty = inject_missing_of(out, seed, row_id="_row").drop("_row")
    return dirty.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields]).select(*RAW_COLUMNS)


def generate_sales(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """As many synthetic sales as the raw table holds, drawn from its catalogues."""
    raw = read_raw(spark, data_dir)
    return generate_sales_of(raw, raw.count(), seed)
