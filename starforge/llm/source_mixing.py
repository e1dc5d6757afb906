"""Mix sources to target weights by repeating each document a Poisson-drawn number of times.

The mean number of copies is the rate at which a source must be repeated to reach
its target share. The draw inverts the Poisson distribution at a number hashed
from the document's id, so a rerun gives the same copies. Copies are then dealt
out over all partitions in hashed order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.operators.sizing import materialize, sized

FLATTENING = 0.5
SEED = 17
#: A greater mean is drawn as a sum of parts of at most this mean; their distribution ends within double precision after so many terms.
PART_MEAN, PART_TERMS = 16.0, 90


def source_rates(docs: DataFrame, weights: DataFrame | None = None, flattening: float = FLATTENING,
                 volume: float = 1.0) -> DataFrame:
    """(source, rate): how often a document of each source must appear on average.

    Sizes are characters of text over all documents. ``weights`` (source, weight)
    sets the target shares; sources that it leaves out, or gives NULL or less than
    0, get none. Without it shares follow size ** ``flattening``: 1 keeps the
    sources' own shares, 0 makes them equal. The mixture holds ``volume`` times the
    input's characters. Documents without a source form a source of their own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(float(flattening))))
    else:
        target = weights.groupBy(F.col("source").alias("_name")).agg(F.sum("weight").cast("double").alias("_weight"))
        shares = sizes.join(target, F.col("source").eqNullSafe(F.col("_name")), "left") \
            .select("source", "size", F.greatest(F.coalesce("_weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    shares = materialize(shares.withColumn("weight", F.when(F.col("size") > 0, F.col("weight")).otherwise(0.0)))
    size, weight = shares.agg(F.sum("size"), F.sum("weight")).first()
    if not size or not weight:
        return shares.select("source", F.lit(0.0).alias("rate"))
    return shares.select("source", (
        F.coalesce(F.try_divide(F.col("weight"), F.col("size")), F.lit(0.0)) * (float(volume) * size / weight)).alias("rate"))


def _distribution(mean: Column) -> Column:
    """P(count <= k) of a Poisson distribution for k = 0, 1, ... PART_TERMS."""
    log_terms = F.transform(F.sequence(F.lit(0), F.lit(PART_TERMS)), lambda k: F.exp(
        k * F.log(mean) - mean - F.element_at(F.array(*[F.lit(math.lgamma(i + 1)) for i in range(PART_TERMS + 1)]), k + 1)))
    return F.transform(F.sequence(F.lit(1), F.lit(PART_TERMS + 1)), lambda n: F.aggregate(
        F.slice(log_terms, 1, n), F.lit(0.0), lambda total, term: total + term))


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) hashed from the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, flattening: float = FLATTENING,
                volume: float = 1.0, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as drawn, in an order shuffled over all partitions.

    Every column stays as it is. Each source's expected characters match its target
    share, whatever the sizes of sources. A source whose texts are all empty or
    NULL can't gain any share and is left out, as are sources without weight.
    Repeated rows draw the same count; rows without a doc_id draw by their text. An
    empty table stays empty.
    """
    rates = source_rates(docs, weights, flattening, volume).filter("rate > 0") \
        .withColumn("parts", F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int"))
    rates = rates.select(F.col("source").alias("name"), "parts", _distribution(F.col("rate") / F.col("parts")).alias("below"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.xxhash64("text")).alias("key"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("below", lambda p: p <= _uniform(F.lit(seed), F.col("key"), part))))
    copies = rows.join(sized(rates).for_join(), F.col("row.source").eqNullSafe(F.col("name"))) \
        .select("row", "key", drawn.alias("copies")).filter("copies > 0") \
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")) \
        .select("row", F.xxhash64(F.lit(seed + 1), F.col("key"), F.col("copy")).alias("place"))
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that large sources weigh less: shares follow the square root of their size."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
