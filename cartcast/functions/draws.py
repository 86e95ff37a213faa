"""Deterministic pseudo-random numbers hashed from row keys, stable across repartitioning and recomputation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_BITS = 53


def uniform_draw(salt: str, seed: int, keys: Sequence[str]) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent draws."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - DOUBLE_BITS) / float(2**DOUBLE_BITS)
