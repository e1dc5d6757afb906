"""Dense surrogate keys and natural-key lookups.

Members are numbered 1..n in natural-key order, NULLs first, without funnelling
rows through one task: they are range partitioned on the key, sorted within
partitions and written, and each partition adds the rows of the partitions before
it. The offsets table has one row per partition, so it is broadcast with a proven
size bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starforge.operators.sizing import Sized, materialize, materialize_grouped


def natural_order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def number_members(members: DataFrame, order_by: list[str], key: str, group: str | None = None,
                   groups: list | None = None, partitions: int | None = None) -> tuple[DataFrame, dict]:
    """Number distinct rows 1..n by ``order_by`` within each value of ``group``, all groups in one pass.

    Returns the rows with ``key`` and ``{group: (rows, bytes)}`` (one entry, None,
    without a group). Equal input gives equal keys under any partitioning, because
    a key is a row's rank in a total order. The number of range partitions follows
    the measured bytes.
    """
    table, stats = materialize_grouped(members, group, "members", groups)
    parts = partitions or max(1, -(-sum(size for _, size in stats.values()) // TARGET_PARTITION_BYTES))
    order = natural_order([group, *order_by] if group else order_by)
    # Range bounds are sampled, so the layout is written before partitions are counted.
    ranked = materialize(table.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()))
    offsets, total = [], 0
    for part, rows in sorted(map(tuple, ranked.groupBy("_part").count().collect())):
        offsets.append((part, total))
        total += rows
    before, seen = F.lit(0), 0
    for value in sorted(stats) if group else []:
        before = F.when(F.col(group) == value, F.lit(seen)).otherwise(before)
        seen += stats[value][0]
    place = F.col("_offset") + F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1 - before
    offset_table = members.sparkSession.createDataFrame(offsets, "_part int, _offset bigint")
    return ranked.join(F.broadcast(offset_table), "_part") \
        .select(place.cast("bigint").alias(key), *members.columns), stats


def assign_dense_keys(df: DataFrame, order_by: list[str], key: str, partitions: int | None = None) -> Sized:
    """Number the rows of ``df`` (already distinct) 1..n by ``order_by``, NULLs first."""
    keyed, stats = number_members(df, order_by, key, partitions=partitions)
    rows, size = stats[None]
    return Sized(keyed, rows, size + 8 * rows)


def lookup_key(df: DataFrame, dim: Sized | DataFrame, on: list[str] | dict[str, str], key: str,
               null_safe: bool = True, keep: bool = False) -> DataFrame:
    """Attach the dimension key whose natural tuple equals the row's.

    ``on`` maps row columns to dimension columns (a list means equal names).
    Unmatched rows get a NULL key (left join). With ``null_safe`` NULL matches
    NULL, so a composite tuple with a NULL part still finds its member; a
    dimension that omits the all-NULL tuple leaves such rows unkeyed. The
    dimension is broadcast only when its row count proves it small; otherwise
    the join shuffles both sides and adaptive execution splits skewed keys.
    ``keep`` keeps the row's natural columns, otherwise they are replaced by the key.
    """
    pairs = [(c, c) for c in on] if isinstance(on, list) else list(on.items())
    if isinstance(dim, Sized):
        right_df = dim.for_join()
    else:
        right_df = dim
    right = right_df.select(F.col(key).alias("_k"), *[F.col(rc).alias(f"_r{i}") for i, (_, rc) in enumerate(pairs)])
    cond = reduce(lambda a, b: a & b, [
        (F.col(lc).eqNullSafe(F.col(f"_r{i}")) if null_safe else F.col(lc) == F.col(f"_r{i}"))
        for i, (lc, _) in enumerate(pairs)])
    joined = df.join(right, cond, "left").drop(*[f"_r{i}" for i in range(len(pairs))])
    joined = joined.withColumnRenamed("_k", key)
    if not keep:
        joined = joined.drop(*[lc for lc, _ in pairs if lc != key])
    return joined

