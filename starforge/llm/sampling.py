"""A bounded sample of rows that a rerun draws again."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SPARE = 1.2


def hashed_sample(df: DataFrame, key: str, rows: int, total: int, seed: int) -> DataFrame:
    """About the ``rows`` rows of least hashed ``key``, never more, out of ``total``.

    Rows above the expected hash are filtered where they lie, so what is sorted
    grows with the sample, not with the table.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) * F.lit(2.0 ** -53)
    return df.filter(place < SPARE * rows / max(total, 1)).orderBy(place, key).limit(rows)
