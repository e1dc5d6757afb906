"""Keyed merges: keep the latest version of each key, upsert into a dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.operators.keys import assign_dense_keys
from starforge.operators.sizing import materialize, read_if_there, sized


KEYS_PER_BLOCK = 1_000_000
#: A block is brought together by this many tasks, so it is stored in no more files at first.
PARTS_PER_BLOCK = 8
BLOCK = "key_block"


def latest_per_key(df: DataFrame, key: str | list[str], order_by: list[str | Column]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order_by`` (later wins).

    A ``max_by`` aggregate is combined map-side, so a key holding a large share
    of the rows is reduced before the shuffle, and merging batches in any
    order, or one twice, gives the same table.
    """
    keys = [key] if isinstance(key, str) else key
    others = [c for c in df.columns if c not in keys]
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return agg.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def merge_latest(current: DataFrame, batch: DataFrame, key: str | list[str], order_by: list[str | Column]) -> DataFrame:
    """Upsert ``batch`` into ``current``: a newer row replaces, a new key inserts."""
    return latest_per_key(current.unionByName(batch), key, order_by)


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table that ``merge_into`` keeps; None before its first batch."""
    table = read_if_there(spark, path)
    return None if table is None else table.drop(BLOCK)


def merge_into(path: str, batch: DataFrame, key: str | list[str], order_by: list[str | Column],
               keys_per_block: int = KEYS_PER_BLOCK) -> None:
    """Upsert ``batch`` into the table at ``path``: a later row replaces, a new key inserts.

    The table is partitioned by blocks of neighbouring values of the first, numeric key
    column. Stored rows are compared by key and version only. New keys are added to their blocks, and
    just the blocks that hold replaced rows are written again. Merging a batch again changes nothing.
    """
    spark, keys = batch.sparkSession, [key] if isinstance(key, str) else key
    latest, stored = _latest_by_block(batch, keys, order_by, keys_per_block), read_if_there(spark, path)
    if stored is None:
        latest.write.mode("append").partitionBy(BLOCK).parquet(path)
        if read_if_there(spark, path) is None:
            replace_partitions(latest, path, BLOCK, [])
        return
    new = materialize(latest)
    touched = [row[0] for row in new.select(BLOCK).distinct().collect()]
    if not touched:
        return
    known = stored.withColumn(BLOCK, F.col(BLOCK).cast("bigint")).filter(F.col(BLOCK).isin(touched)).select(*new.columns)
    version = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    before, after = (df.select(BLOCK, *keys, version.alias("_version")) for df in (known, new))
    met = sized(after.join(before, _same_key(after, before, keys)).select(
        after[BLOCK], *[after[k] for k in keys], (after["_version"] > before["_version"]).alias("_newer")))
    replaced, stale = met.df.filter("_newer"), met.df.filter("not _newer")
    rewritten = [row[0] for row in replaced.select(BLOCK).distinct().collect()]
    again = F.col(BLOCK).isin(rewritten)
    added = _without(new, stale, keys, met.small())
    kept = _without(known.filter(again), replaced, keys, met.small())
    # Blocks are added to first: if the merge stops in between, its repetition finds these rows stored.
    if len(rewritten) < len(touched):
        rows = added.filter(~again)
        (rows if met.small() else rows.hint("rebalance", BLOCK)).write.mode("append").partitionBy(BLOCK).parquet(path)
    if rewritten:
        replace_partitions(kept.unionByName(added.filter(again)), path, BLOCK, rewritten, moved=not met.small())


def _latest_by_block(batch: DataFrame, keys: list[str], order_by: list[str | Column], keys_per_block: int) -> DataFrame:
    """The latest row of each key with its block; rows move once, to where neighbouring keys are written together."""
    first = F.col(keys[0])
    part = F.coalesce(F.floor(first / max(keys_per_block // PARTS_PER_BLOCK, 1)), F.lit(-1)).cast("bigint")
    block = F.coalesce(F.floor(first / keys_per_block), F.lit(-1)).cast("bigint")
    placed = batch.withColumn(BLOCK, block).withColumn("_part", part).repartition("_part")
    return latest_per_key(placed, [BLOCK, "_part", *keys], order_by).drop("_part")


def _same_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys], left[BLOCK] == right[BLOCK])


def _without(rows: DataFrame, gone: DataFrame, keys: list[str], small: bool) -> DataFrame:
    return rows.join(F.broadcast(gone) if small else gone, _same_key(rows, gone, keys), "left_anti")


def replace_partitions(df: DataFrame, path: str, column: str, values: list, moved: bool = True) -> None:
    """Put ``df`` in place of the stored partitions that have one of its ``values`` in ``column``; others stay.

    Rows that have ``moved`` away from others of their partition are first brought together again.
    """
    if values:
        (df.hint("rebalance", column) if moved else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(column).parquet(path)
    elif read_if_there(df.sparkSession, path) is None:  # an empty table still has its columns
        df.drop(column).write.mode("append").parquet(f"{path}/{column}=__HIVE_DEFAULT_PARTITION__")


def upsert_members(existing: DataFrame, updates: DataFrame, match: str, key: str,
                   attributes: dict[str, str], stamp_col: str, stamp) -> DataFrame:
    """Upsert ``updates`` (one row per ``match`` value) into a keyed dimension.

    Members whose ``match`` value has an update take its ``attributes``
    (update column -> member column) and ``stamp``; all members sharing the
    value are updated and keep their keys. Values not yet present become new
    members with keys after the greatest existing key, in ascending ``match``
    order. Other members are unchanged.
    """
    upd = updates.select(F.col(match).alias("_m"), *[F.col(s).alias(f"_u_{t}") for s, t in attributes.items()])
    joined = existing.join(upd, existing[match] == upd["_m"], "left")
    hit = F.col("_m").isNotNull()
    kept = joined.select(*[
        (F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)) if c in attributes.values()
         else F.when(hit, F.lit(stamp)).otherwise(F.col(c)) if c == stamp_col else F.col(c)).alias(c)
        for c in existing.columns])
    new = updates.join(existing.select(match).filter(F.col(match).isNotNull()).distinct(), match, "left_anti")
    top = existing.agg(F.max(key).alias("m")).first()["m"] or 0
    numbered = assign_dense_keys(new.select(match).distinct(), [match], "_n").df
    new_rows = new.join(numbered, match).select(*[
        (F.col("_n") + F.lit(top)).cast("bigint").alias(c) if c == key
        else F.col(match).alias(c) if c == match
        else F.col(next(s for s, t in attributes.items() if t == c)).alias(c) if c in attributes.values()
        else F.lit(stamp).alias(c) if c == stamp_col
        else F.lit(None).cast(dict(existing.dtypes)[c]).alias(c)
        for c in existing.columns])
    return kept.unionByName(new_rows)
