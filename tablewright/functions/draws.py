"""Seeded pseudo-random values derived from row keys, deterministic across row order, partitioning and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_hash(seed: int, *key_cols: Column) -> Column:
    """Hash each key to a pseudo-random 64-bit integer. All null keys get the same value."""
    return xxhash64(lit(seed).cast("long"), *key_cols)


def seeded_uniform(seed: int, *key_cols: Column) -> Column:
    """Hash each key to a pseudo-random double in ``[0, 1)``."""
    return shiftrightunsigned(seeded_hash(seed, *key_cols), 11) / float(2**53)
