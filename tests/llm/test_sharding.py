"""Tests that shards are complete, contiguously numbered and balanced regardless of data skew."""

import random

import pytest

from pairmill.llm.sharding import ShardingConfig, assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    make_documents_df,
    make_edge_case_texts,
    make_sentence,
)
from tests.support import group_rows, sort_rows, collect_tuples


def shard_sizes(rows):
    shards = group_rows(rows, "shard")
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


@pytest.mark.parametrize("balance", [ShardingConfig(), ShardingConfig(5, tolerance=0)])
def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(spark, balance):
    rng = random.Random(16)
    texts = [make_sentence(rng, rng.choice([2, 10, 60])) for _ in range(4000)] + [
        make_sentence(rng, 30)
    ] * 2000
    docs_df = documents(spark, texts)
    rows = assign_shards(docs_df, balance).collect()
    sizes = shard_sizes(rows)
    mean_size = sum(sizes.values()) / balance.shards
    assert sorted(sizes) == list(range(balance.shards)) and sorted(
        row.doc_id for row in rows
    ) == list(range(6000))
    max_deviation = max(balance.tolerance * mean_size, *(row.size for row in rows))
    assert all(abs(size - mean_size) <= max_deviation for size in sizes.values())
    num_group_splits = sum(
        len({row.shard for row in duplicates}) - 1
        for duplicates in group_rows(rows, "text").values()
    )
    assert num_group_splits < balance.shards
    assert collect_tuples(assign_shards(docs_df.repartition(3), balance)) == sort_rows(
        rows
    )


def test_shards_are_contiguous_key_ranges_and_do_not_split_groups_within_tolerance(
    spark,
):
    """Check that, in key order, each shard boundary is within half the tolerance of its ideal position."""
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "repeat('x', id % 600 % 7) || (id % 600) AS text"
    )
    keyed_df = docs_df.selectExpr("*", "shiftrightunsigned(xxhash64(text), 1) AS key")
    sharded_df = assign_shards(keyed_df, ShardingConfig(10, tolerance=0.025))
    groups = [
        group for _, group in sorted(group_rows(sharded_df.collect(), "key").items())
    ]
    assert all(len({row.shard for row in group}) == 1 for group in groups)
    shards = [group[0].shard for group in groups]
    sizes = [sum(row.size for row in group) for group in groups]
    boundaries = [
        sum(sizes[: shards.index(shard)]) * 10 / sum(sizes) for shard in range(10)
    ]
    assert shards == sorted(shards) and boundaries == pytest.approx(
        range(10), abs=0.0125
    )


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "no id"),
        (None, None),
        *[(3, "one")] * 40,
    ]
    written_df = write_shards(
        assign_shards(make_documents_df(spark, rows)), str(tmp_path / "shards")
    )
    assert collect_tuples(written_df, "doc_id", "text") == sort_rows(rows)
    assert set(shard_sizes(written_df.collect())) <= set(range(24))
    assert {(row.key, row.range) for row in written_df.collect()} == {
        ("extra", "extra")
    }


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, [])), str(tmp_path / "shards")
        ).collect()
        == []
    )
