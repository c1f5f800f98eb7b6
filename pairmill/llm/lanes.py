"""Skew joins between two large tables that salt only the hot keys, in proportion to their row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pairmill.operators.skew import LookupTable

ROWS_PER_SALT = 100_000
_LANE, _LANES = "_lane", "_lanes"


class KeySalter:
    """Assigns each key one salt bucket per ``rows_per_lane`` rows. ``counts`` holds the key columns and ``count``.

    Only keys with multiple buckets are stored in the lookup table, which is broadcast if it is small enough. The
    counts affect partitioning but never the result: a key missing from ``counts`` gets a single bucket.
    """

    def __init__(self, counts: DataFrame, rows_per_lane: int = ROWS_PER_SALT):
        self._keys = [column for column in counts.columns if column != "count"]
        num_salts = ceil(col("count") / rows_per_lane).alias(_LANES)
        hot_keys = counts.where(col("count") > rows_per_lane).select(
            *self._keys, num_salts
        )
        self._hot = None if hot_keys.isEmpty() else LookupTable(hot_keys)

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        *,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Run a salted ``inner`` or ``left`` join on the key columns. ``right`` should have few rows per key.

        Rows of ``left`` are salted by hashing ``spread_by``; rows of ``right`` are replicated to each of their
        key's salt buckets.
        """
        if self._hot is None:
            return left.join(right, self._keys, how)
        num_salts = coalesce(_LANES, lit(1))
        salted = self._hot.join(left, self._keys, "left", spread_by=spread_by)
        salted = salted.withColumn(_LANE, pmod(xxhash64(*spread_by), num_salts)).drop(
            _LANES
        )
        replicated = self._hot.join(right, self._keys, "left", spread_by=self._keys)
        replicated = replicated.withColumn(
            _LANE, explode(sequence(lit(0), num_salts - 1))
        ).drop(_LANES)
        return salted.join(replicated, [*self._keys, _LANE], how).drop(_LANE)
