"""Exact deduplication: keep the first occurrence of each output, compared after trimming and lowercasing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from pairmill.functions.text import fingerprint
from pairmill.operators.skew import SALT, with_salt


def drop_exact_duplicates(pairs: DataFrame, order_col: str) -> DataFrame:
    """Return the first pair in each group of duplicate outputs, with the group size as ``copies``.

    ``order_col`` identifies and orders the pairs; repeated rows count once. Only fingerprints are grouped,
    with map-side aggregation. The texts are then joined back on ``order_col``, which has no hot keys.
    """
    first_occurrences = (
        pairs.select(order_col, fingerprint("output").alias("fingerprint"))
        .distinct()
        .groupBy("fingerprint")
        .agg(F.min(order_col).alias(order_col), count("*").alias("copies"))
    )
    return pairs.join(
        first_occurrences.select(order_col, "copies"), order_col
    ).dropDuplicates([order_col])


def mark_exact_duplicates(
    df: DataFrame,
    order_col: str,
    scope_cols: Sequence[str] = (),
    *,
    small_scopes: bool = False,
) -> DataFrame:
    """Add ``duplicate_of``, linking each duplicate to the first row with the same ``fingerprint`` and ``scope_cols``.

    Rows with a null fingerprint are never marked. A boilerplate answer can skew a scope, so the first
    row is found per salt and then across salts, which reads ``df`` twice. Set ``small_scopes`` to use a
    single window instead if every scope is known to fit in one task.
    """
    keyed_df = df.withColumn("_group", struct(*scope_cols, "fingerprint"))
    group_window = Window.partitionBy("_group")
    has_fingerprint = col("fingerprint").isNotNull()
    if small_scopes:
        # Partition by the original columns to avoid another shuffle if the data is already partitioned by scope.
        fingerprint_window = Window.partitionBy(*scope_cols, "fingerprint")
        annotated_df = df.withColumn(
            "_first",
            F.min(when(has_fingerprint, col(order_col))).over(fingerprint_window),
        )
    else:
        salted_df = with_salt(keyed_df, [order_col])
        first_occurrences = (
            salted_df.where(has_fingerprint)
            .groupBy("_group", SALT)
            .agg(F.min(order_col).alias("_first"), count("*").alias("_copies"))
            .withColumns(
                {
                    "_first": F.min("_first").over(group_window),
                    "_copies": F.sum("_copies").over(group_window),
                }
            )
            .where("_copies > 1")
        )
        annotated_df = salted_df.join(first_occurrences, ["_group", SALT], "left")
    first_id = col("_first")
    return annotated_df.select(
        *df.columns, when(first_id < col(order_col), first_id).alias("duplicate_of")
    )
