"""Deterministic pseudo-random values derived by hashing a row's key columns.

Values are stable across task retries, repartitioning and resumed runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def draw(namespace: str, random_seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer; values are independent across namespaces, seeds and keys."""
    return xxhash64(lit(f"{namespace}:{random_seed}"), *key_cols)


def seeded_random_int(
    bound: int, namespace: str, random_seed: int, *key_cols: Column | str
) -> Column:
    """Return a uniform integer from 0 to ``bound - 1``."""
    return pmod(draw(namespace, random_seed, *key_cols), lit(bound)).cast("int")
