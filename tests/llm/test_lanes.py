"""Tests comparing salted joins with regular joins."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from pairmill.llm.lanes import KeySalter
from tests.support import physical_plan, spark_settings, collect_tuples

NUM_ROWS = 9000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one join key and a few have null keys."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key", "id"
    )


@pytest.fixture
def table(spark):
    """Return a lookup table with two rows for each even join key."""
    return spark.range(NUM_ROWS).selectExpr("id - id % 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_salted_join_matches_regular_join(spark, rows, table, how, broadcast_limit):
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = KeySalter(rows.groupBy("key").count(), 40).join(
            rows, table, how, spread_by=["id"]
        )
        assert joined_df.columns == ["key", "id", "value"]
        assert collect_tuples(joined_df) == collect_tuples(rows.join(table, "key", how))


def test_salting_reduces_partition_skew_without_aqe(spark, rows, table):
    def get_max_partition_fraction(df):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        return max(sizes) / sum(sizes)

    with spark_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
        },
    ):
        assert get_max_partition_fraction(rows.join(table, "key")) > 0.5
        assert (
            get_max_partition_fraction(
                KeySalter(rows.groupBy("key").count(), 20).join(
                    rows, table, spread_by=["id"]
                )
            )
            < 0.2
        )


def test_keys_within_bucket_size_are_not_salted(rows, table):
    joined_df = KeySalter(rows.groupBy("key").count(), NUM_ROWS // 3).join(
        rows, table, spread_by=["id"]
    )
    assert "_lane" not in physical_plan(joined_df)


def test_skips_checkpoint_without_hot_keys(rows, table, without_broadcast):
    with patch("pairmill.session.checkpoint") as mock_checkpoint:
        KeySalter(rows.groupBy("key").count(), NUM_ROWS).join(
            rows, table, spread_by=["id"]
        )
    mock_checkpoint.assert_not_called()
