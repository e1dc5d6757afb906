"""Reproducible pseudo-random draws from column values.

A draw hashes (seed, row identity, purpose), so it does not depend on
partitioning, task retries or the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_TWO_63 = float(2 ** 63)


def hash_long(seed: int, *parts: Column | str) -> Column:
    """A non-negative 63-bit hash of the seed and parts."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform(seed: int, *parts: Column | str) -> Column:
    """A draw uniform on [0, 1)."""
    return hash_long(seed, *parts).cast("double") / F.lit(_TWO_63)


def below(seed: int, n: Column | int, *parts: Column | str) -> Column:
    """A draw uniform on the integers 0..n-1."""
    return F.pmod(hash_long(seed, *parts), n if isinstance(n, Column) else F.lit(n))
