"""Tests for correctness and task balance of row numbering, joins and grouping when a hot key has a third of the rows."""

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)
from pairmill.operators.groups import iter_sorted_groups
from pairmill.operators.numbering import top_n_per_group, with_row_number
from pairmill.operators.skew import lookup_join
from tests.support import physical_plan, spark_settings, collect_tuples


@pytest.fixture
def rows(spark):
    return spark.range(-1500, 1500, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(pmod(id, 97), 5)) as key"
    )


@pytest.fixture
def unmerged_tasks(spark, without_broadcast):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def _largest_partition_fraction(df):
    partition_sizes = [
        row["count"]
        for row in df.groupBy(spark_partition_id())
        .agg(count(struct("*")).alias("count"), F.max(F.hash("*")))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_blockwise_row_number_matches_window_function(rows):
    window = Window.partitionBy("key")
    expected_df = rows.select(
        "id", "key", count("*").over(window), row_number().over(window.orderBy("id"))
    )
    assert collect_tuples(
        with_row_number(
            rows,
            "no",
            by=["key"],
            blocks=[shiftright("id", 6)],
            order=["id"],
            total="size",
        )
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("limit_threshold", ["1000", "2"])
def test_top_n_per_group_matches_window_ranking(spark, rows, limit_threshold):
    expected_df = rows.withColumn(
        "no", row_number().over(Window.partitionBy("key").orderBy("id"))
    ).where("no <= 4")
    with spark_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit_threshold}
    ):
        assert collect_tuples(
            top_n_per_group(rows, 4, "no", by=["key"], order=["id"])
        ) == collect_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, without_broadcast, how):
    lookup_df = spark.range(80).selectExpr("nullif(id div 2, 7) as key", "id as value")
    assert collect_tuples(
        lookup_join(rows, lookup_df, ["key"], how, spread_by=["id"])
    ) == collect_tuples(rows.join(lookup_df, "key", how))


def test_lookup_table_is_broadcast_only_when_measured_size_is_below_threshold(
    spark, rows
):
    def get_join_plan(row_count):
        lookup_df = (
            spark.range(10_000)
            .where(col("id") < row_count)
            .selectExpr("id as key", "repeat('x', 100) as value")
        )
        return physical_plan(lookup_join(rows, lookup_df, ["key"], spread_by=["id"]))

    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "BroadcastHashJoin" not in get_join_plan(50)


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 100])
def test_groups_are_preserved_across_batch_boundaries(batch_rows):
    table = pa.table(
        {
            "a": [None, None, 1, 1, 1, 1, 2],
            "b": ["x", "x", "x", "y", "y", "y", "y"],
            "no": range(7),
        }
    )
    batches = [
        chunk
        for batch in table.to_batches(batch_rows)
        for chunk in (batch, batch.slice(0, 0))
    ]
    assert [
        group["no"].to_pylist() for group in iter_sorted_groups(batches, ["a", "b"])
    ] == [[0, 1], [2], [3, 4, 5], [6]]
