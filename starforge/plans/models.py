"""Learned estimates: order cancellation, missing mileage and monthly order forecasts.

Training and scoring run as Spark jobs: MLlib pipelines for the classifier,
grouped aggregates joined back for the mileage estimator and the per-showroom
trend forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.functions.columns import month_start
from starforge.operators.sizing import materialize, sized
from starforge.plans.sales import read_raw, transformed_sales, validate

LABELLED_STATUSES = ["Pending", "Completed", "Cancelled"]


def one_per_car(valid: DataFrame) -> DataFrame:
    """Price-valid rows with one row per car_id (copies share a car_id)."""
    return valid.dropDuplicates(["car_id"])


def is_holdout(col: str = "car_id") -> F.Column:
    return F.pmod(F.col(col), F.lit(10)) == 0


# ---- cancellation ---------------------------------------------------------------------------

CATEGORICAL = ["model", "fuel_type", "payment_method", "showroom_name", "engine_type"]
CATEGORY_WIDTH = 512


def cancellation_features(df: DataFrame) -> DataFrame:
    """Numeric features with NULL indicators; categories with NULL as its own value."""
    numeric = {
        "price": F.col("price").cast("double"),
        "lag_days": F.datediff("order_date", "year").cast("double"),
        "delivery_days": F.datediff("delivery_date", "order_date").cast("double"),
        "discount_rate": F.when(F.col("price") > 0, F.col("discounted_price") / F.col("price")).cast("double"),
        "commission": F.col("commission_obtained").cast("double"),
        "customer_age": F.col("customer_age").cast("double"),
        "mileage": F.col("mileage").cast("double"),
    }
    cols = {f"f_{k}": F.coalesce(v, F.lit(0.0)) for k, v in numeric.items()}
    cols.update({f"n_{k}": v.isNull().cast("double") for k, v in numeric.items()})
    cols.update({f"c_{c}": F.coalesce(F.col(c), F.lit("<null>")) for c in CATEGORICAL})
    return df.withColumns(cols)


def cancellation_pipeline(feature_df: DataFrame) -> Pipeline:
    numeric = [c for c in feature_df.columns if c.startswith("f_") or c.startswith("n_")]
    cats = [f"c_{c}" for c in CATEGORICAL]
    # Hashed to a fixed width: the model's size doesn't follow the number of showrooms or models.
    hasher = FeatureHasher(inputCols=cats, outputCol="categories", numFeatures=CATEGORY_WIDTH)
    assembler = VectorAssembler(inputCols=[*numeric, "categories"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001,
                            standardization=True)
    return Pipeline(stages=[hasher, assembler, lr])


def predict_cancellation_of(valid: DataFrame) -> DataFrame:
    """Scores for hold-out orders and orders with no status, from a model trained on the rest."""
    cars = cancellation_features(one_per_car(valid))
    labelled = cars.filter(F.col("order_status").isin(LABELLED_STATUSES)).withColumn(
        "label", (F.col("order_status") == "Cancelled").cast("double"))
    train = labelled.filter(~is_holdout())
    fitted = cancellation_pipeline(train).fit(train)
    features = PipelineModel(stages=fitted.stages[:-1])
    to_score = cars.filter(F.col("order_status").isNull() | (
        F.col("order_status").isin(LABELLED_STATUSES) & is_holdout()))
    return features.transform(to_score).select(
        "car_id", logistic_score(fitted.stages[-1], "features").alias("p_cancelled"))


def logistic_score(model, features: str) -> F.Column:
    """P(label = 1) of a fitted binary logistic model as a column expression.

    Scoring from the learnt coefficients keeps the work in SQL expressions and
    ships no fitted model object to the executors.
    """
    coefficients = F.array(*[F.lit(float(c)) for c in model.coefficients.toArray()])
    products = F.zip_with(vector_to_array(features), coefficients, lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v) + F.lit(float(model.intercept))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predict_order_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of cancellation for hold-out orders and orders without a status."""
    valid, _ = validate(read_raw(spark, data_dir))
    return predict_cancellation_of(valid)


def roc_auc(scores: DataFrame, score: str = "score", label: str = "label") -> float:
    """Area under the ROC curve by the rank-sum formula (ties get average ranks)."""
    ranked = scores.select(score, label).groupBy(score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos"))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    agg = ranked.agg(F.sum(F.col("pos") * (F.col("before") + (F.col("n") + 1) / 2.0)).alias("r"),
                     F.sum("pos").alias("p"), F.sum("n").alias("t")).first()
    p, t = float(agg["p"]), float(agg["t"])
    neg = t - p
    return (float(agg["r"]) - p * (p + 1) / 2.0) / (p * neg)


# ---- mileage ------------------------------------------------------------------------------

# From the most specific car description to the least: the first with training rows wins.
MILEAGE_LEVELS = [
    ["make", "model", "engine_type", "fuel_type", "price"],
    ["model", "engine_type", "fuel_type"],
    ["model"],
    ["make", "engine_type", "fuel_type"],
    ["engine_type", "fuel_type"],
    ["fuel_type", "price"],
    ["fuel_type"],
]


def predict_mileage_of(valid: DataFrame) -> DataFrame:
    """Back-off mean estimator learnt from cars with a known mileage.

    Each level's group means are an aggregate joined back (broadcast when the
    measured table is small); predictions are clamped to the range of training
    mileages of the same fuel type.
    """
    cars = materialize(one_per_car(valid.select("car_id", "make", "model", "engine_type", "fuel_type", "price", "mileage")))
    train = cars.filter(F.col("mileage").isNotNull() & ~is_holdout())
    target = cars.filter(F.col("mileage").isNull() | is_holdout())
    out = target.select("car_id", "make", "model", "engine_type", "fuel_type", "price")
    for i, level in enumerate(MILEAGE_LEVELS):
        means = sized(train.groupBy(*level).agg(F.avg("mileage").alias(f"_m{i}")))
        out = out.join(means.for_join(), level, "left")
    overall = train.agg(F.avg("mileage").alias("a"), F.min("mileage").alias("lo"),
                        F.max("mileage").alias("hi")).first()
    bounds = sized(train.groupBy("fuel_type").agg(F.min("mileage").alias("_lo"), F.max("mileage").alias("_hi")))
    guess = F.coalesce(*[F.col(f"_m{i}") for i in range(len(MILEAGE_LEVELS))], F.lit(overall["a"]))
    lo = F.coalesce(F.col("_lo"), F.lit(overall["lo"]))
    hi = F.coalesce(F.col("_hi"), F.lit(overall["hi"]))
    joined = out.join(bounds.for_join(), "fuel_type", "left")
    return joined.select("car_id", F.least(F.greatest(F.round(guess), lo), hi).cast("int").alias("predicted_mileage"))


def predict_missing_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mileage for cars without one and for held-out cars."""
    valid, _ = validate(read_raw(spark, data_dir))
    return predict_mileage_of(valid)


# ---- forecast -----------------------------------------------------------------------------

def forecast_monthly_orders_of(transformed: DataFrame, horizon: int = 3) -> DataFrame:
    """Per showroom, a least-squares linear trend over monthly orders (months
    without orders count as zero), projected ``horizon`` months past the last
    month of the history; negative projections are clipped to zero."""
    monthly = (transformed.filter(F.col("order_date").isNotNull() & F.col("showroom_name").isNotNull())
               .groupBy("showroom_name", month_start("order_date").alias("month"))
               .agg(F.count_distinct("order_id").alias("orders")))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span["first"] is None:
        return transformed.sparkSession.createDataFrame(
            [], "showroom_name string, month date, forecast_orders double, history_months bigint")
    every_month = F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]), F.expr("INTERVAL 1 MONTH")))
    grid = monthly.select("showroom_name").distinct().select("showroom_name", every_month.alias("month"))
    series = (grid.join(monthly, ["showroom_name", "month"], "left")
              .withColumn("orders", F.coalesce("orders", F.lit(0)))
              .withColumn("x", F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")))
    fit = series.groupBy("showroom_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("orders").alias("sy"),
        F.sum(F.col("x") * F.col("orders")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("month").alias("last_month"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = fit.select("*", steps).withColumn("month", F.add_months("last_month", F.col("step")))
    x = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")
    return ahead.select("showroom_name", "month", F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x)
                        .alias("forecast_orders"), F.col("n").alias("history_months"))


def forecast_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next three months' orders per showroom from a linear trend of its history."""
    return forecast_monthly_orders_of(transformed_sales(spark, data_dir, mileage=False))
