"""Reproducible randomness: every random choice is a hash of (seed, salt, key)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt, *keys) -> Column:
    """A 64-bit hash of seed, salt and keys; the same on any partitioning or row order.

    ``salt`` separates independent uses (an epoch, a mask index, a bucket); use it to get
    a different permutation from the same seed.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    salt_col = salt if isinstance(salt, Column) else F.lit(str(salt))
    return F.xxhash64(F.lit(int(seed)), salt_col, *cols)
