"""Row numbering and ranking for groups of any size, without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from pairmill.operators.skew import SALT, lookup_join, with_salt
from pairmill.session import materialize_to_parquet, get_task_count_for_rows

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_row_number(
    df: DataFrame,
    output_col: str,
    *,
    by: Sequence[str] = (),
    blocks: Sequence[Column],
    order: Sequence[str],
    weight: Column | None = None,
    total: str | None = None,
    keep_order: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group, ordered by ``blocks`` and then by ``order``.

    ``blocks`` splits the sort order into ranges small enough for one task. Rows are ranked only within their
    block; the only group-wide window processes one count per block. With ``weight``, the result is the running
    sum of the weights. ``total`` names an extra column for the group total. With ``keep_order``, each group
    stays sorted across the output partitions, ready to be written.

    ``df`` is scanned twice unless ``keys`` is given: the same rows projected to the columns the blocks need.
    """
    weight = lit(1) if weight is None else weight
    prefix = _get_unused_prefix(df)
    block_col, offset_col, total_col, range_col = (
        f"{prefix}{suffix}" for suffix in ("block", "offset", "total", "range")
    )
    # Use a struct join key so that null group values match.
    block_key = struct(
        *by, *(expr.alias(f"_{i}") for i, expr in enumerate(blocks))
    ).alias(block_col)
    keyed = df.withColumn(block_col, block_key)
    keys = df if keys is None else keys
    group_window = Window.partitionBy(*(col(block_col)[column] for column in by))
    cumulative_window = group_window.orderBy(block_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        keys.groupBy(block_key)
        .agg(F.sum(weight).alias("size"))
        .select(
            block_col,
            (F.sum("size").over(cumulative_window) - col("size")).alias(offset_col),
            F.sum("size").over(group_window).alias(total_col),
        )
    )
    if keep_order:
        num_partitions, partition_id = _plan_range_partitions(
            df.sparkSession,
            by,
            offset_col,
            total_col,
            size=keys.agg(F.sum(weight)).first()[0] or 0,
        )
        with_offsets = lookup_join(keyed, offsets, [block_col], spread_by=order)
        with_offsets = with_offsets.withColumn(range_col, partition_id).repartitionById(
            num_partitions, range_col
        )
    else:
        with_offsets = keyed.join(offsets, block_col)
    block_window = Window.partitionBy(
        *([range_col] if keep_order else []), block_col
    ).orderBy(*order)
    running_sum = F.sum(weight).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    output_exprs = ({total: col(total_col)} if total else {}) | {
        output_col: col(offset_col) + running_sum
    }
    return with_offsets.withColumns(output_exprs).drop(
        block_col, offset_col, total_col, range_col
    )


def _get_unused_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary column names that cannot collide with the columns of ``df``."""
    return "_" * (
        1 + max((len(name) - len(name.lstrip("_")) for name in df.columns), default=0)
    )


def _plan_range_partitions(
    spark: SparkSession, by: Sequence[str], offset_col: str, total: str, size: int
) -> tuple[int, Column]:
    """Return the partition count and each block's partition ID, assigned in offset order without sampling.

    Each group gets a proportional run of consecutive partitions. The starting partition is hashed so that
    small groups do not all land in the same one.
    """
    num_partitions = get_task_count_for_rows(spark, size)
    rows_per_partition = size // num_partitions + 1
    start_partition = pmod(
        xxhash64(lit(0), *by),
        F.expr(f"{num_partitions} - {total} div {rows_per_partition}"),
    )
    return num_partitions, (
        start_partition + F.expr(f"{offset_col} div {rows_per_partition}")
    ).cast("int")


def with_row_number_by_range(
    df: DataFrame, output_col: str, *, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`with_row_number`, but use Spark's sampled range partitioning when there are no natural blocks.

    The sorted rows are materialized to a scratch table to keep the ranges stable. The ``by`` columns must not be null.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_exprs = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    materialized = materialize_to_parquet(
        sorted_df.withColumns(position_exprs), "ranges"
    )
    range_stats = materialized.groupBy(*by, "_range").agg(
        count("*").alias("_size"), F.max("_row").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = range_stats.select(
        *by, "_range", (cumulative_count - col("_last")).alias("_shift")
    )
    with_offsets = lookup_join(
        materialized, offsets, [*by, "_range"], spread_by=["_row"]
    )
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    rank_col: str,
    *,
    by: Sequence[str],
    order: Sequence[str],
    ties: bool = False,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    With ``ties``, use a dense rank: rows with equal ``order`` values share a rank and count as one.
    For small ``n``, Spark applies the group limit before the shuffle. From that threshold up, a salted
    first pass does the same pruning, so no single task receives all of a large group.
    """

    def filter_top_n(candidates: DataFrame, *group_cols: str) -> DataFrame:
        rank = (dense_rank() if ties else row_number()).over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, rank).where(col(rank_col) <= n)

    if n >= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        df = filter_top_n(with_salt(df, order), *by, SALT).drop(SALT)
    return filter_top_n(df, *by)
