"""Salting and broadcast helpers for joins and aggregations on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from pairmill.session import (
    broadcast_limit,
    checkpoint_with_count,
    estimate_size_bytes,
    checkpoint_with_metrics,
    get_task_count,
)

SALT = "_salt"
_SALTS_PER_TASK = 4
_ROWS_PER_SALT = 1_000
# Spark estimates sizes from compressed files; in memory a table can be this many times larger.
_COMPRESSION_ALLOWANCE = 16


def with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a salt column that distributes each key's rows across all tasks and is deterministic across retries."""
    num_salts = _SALTS_PER_TASK * get_task_count(rows.sparkSession)
    return rows.withColumn(SALT, pmod(F.hash(*spread_by), lit(num_salts)))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Shuffle join on the join key and a salt, replicating each ``table`` row only for the salts its key uses."""
    salted = with_salt(rows, spread_by)
    replicated = table.join(salted.select(*on, SALT).distinct(), list(on))
    return salted.join(replicated, [*on, SALT], how).drop(SALT)


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size as eight bytes per column plus the length of its string, binary and nested values."""
    size_terms = [f"{8 * len(table.columns)}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_terms.append(f"zeroifnull(octet_length({name}))")
        elif "<" in dtype:
            size_terms.append(f"zeroifnull(octet_length(string({name})))")
    return expr(" + ".join(size_terms))


class LookupTable:
    """A reusable lookup table with few rows per key, for joining to DataFrames whose keys may be skewed.

    The table is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``. Unless its estimated size
    is far below that, it is eagerly checkpointed to measure its size. Larger tables use a salted join,
    because AQE skew join handling does not apply when the other side of the join is an aggregate.
    """

    def __init__(self, table: DataFrame) -> None:
        threshold = broadcast_limit(table.sparkSession)
        self.table = table
        self.is_small = estimate_size_bytes(table) * _COMPRESSION_ALLOWANCE <= threshold
        if not self.is_small:
            self.table, metrics = checkpoint_with_metrics(
                table, bytes=zeroifnull(F.sum(_estimate_row_bytes(table)))
            )
            self.is_small = metrics["bytes"] <= threshold

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Join ``rows`` to the lookup table using a broadcast or salted join.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; ``spread_by`` must vary within a join key.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        return salted_join(rows, self.table.hint("merge"), on, how, spread_by)

    def join_wide(
        self, rows: DataFrame, on: Sequence[str], how: str, *, spread_by: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`join`, but for wide lookup rows, which are shuffled once and replicated only for hot keys."""
        if self.is_small:
            return self.join(rows, on, how, spread_by=spread_by)
        salt_counts = rows.groupBy(*on).agg(
            ceil(count("*") / _ROWS_PER_SALT).alias("_salts")
        )
        salt_counts, num_hot_keys = checkpoint_with_count(
            salt_counts.where("_salts > 1")
        )
        if not num_hot_keys:
            return rows.join(self.table.hint("merge"), list(on), how)
        hot_keys = LookupTable(salt_counts)
        num_salts = coalesce("_salts", lit(1))
        salted = hot_keys.join(rows, on, "left", spread_by=spread_by).withColumn(
            SALT, pmod(F.hash(*spread_by), num_salts)
        )
        exploded_salts = explode(sequence(lit(0), num_salts - 1))
        replicated = hot_keys.join(self.table, on, "left", spread_by=on).withColumn(
            SALT, exploded_salts
        )
        return (
            salted.drop("_salts")
            .join(replicated.drop("_salts").hint("merge"), [*on, SALT], how)
            .drop(SALT)
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with few rows per key; see :class:`LookupTable`."""
    return LookupTable(table).join(rows, on, how, spread_by=spread_by)
