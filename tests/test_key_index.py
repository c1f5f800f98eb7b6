"""Tests comparing the key index with Python sets under appends, cleaning and crashes. All test data is synthetic."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pairmill.plans.curation import merge_new_outputs
from pairmill.session import create_local_df
from pairmill.sources.commits import ParquetTable
from pairmill.sources.key_index import KeyIndex
from pairmill.sources.store import PairStore
from tests.support import physical_plan, make_answer, collect_tuples

PAIRS_SCHEMA = "pair_id long, output_file string, instruction string, output string, source_seed string, teacher_model string"


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "odd [name]"), "key long")


def make_key_index(table):
    return KeyIndex(
        table.folder,
        "_keys",
        "key long",
        ["key"],
        lambda commits: table.read(commits).select("key"),
        16,
    )


def keys(spark, values):
    return create_local_df(spark, list(zip(values)), "key long")


def found(table, values):
    return {
        key
        for (key,) in make_key_index(table)
        .matching(keys(table.folder.spark, values))
        .collect()
    }


def corrupt_files(paths):
    """Overwrite the files with invalid bytes so that any attempt to read them fails the test."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"?" * path.stat().st_size)


def pairs(spark, topics, first_id=0, output_file="a.parquet"):
    rows = [
        (pair_id, output_file, "Why so?", make_answer(topic), "", "")
        for pair_id, topic in enumerate(topics, first_id)
    ]
    return create_local_df(spark, rows, PAIRS_SCHEMA)


def test_lookups_match_reference_set_across_appends_and_overwrites(spark, table):
    rng, stored_keys = random.Random(1), set()
    assert found(table, [1]) == set()
    for size, overwrite in [
        (0, False),
        (90, False),
        (10, False),
        (9, False),
        (20, True),
        (3, False),
    ]:
        new_keys = [rng.randrange(200) for _ in range(size)] + [7] * size
        (table.replace if overwrite else table.append)(keys(spark, new_keys))
        stored_keys = set(new_keys) | (set() if overwrite else stored_keys)
        lookup_keys = [*rng.sample(range(200), 60), *new_keys[:2], 7, 7, None]
        assert found(table, lookup_keys) == stored_keys & set(lookup_keys)
        assert all(
            older.size > 2 * newer.size
            for older, newer in pairwise(make_key_index(table).segments())
        )
    assert found(table, []) == set()


def test_small_lookup_reads_one_bucket_and_no_table_files(spark, table):
    table.append(keys(spark, range(100)))
    (segment,) = make_key_index(table).catch_up()
    part_files = Path(segment.commit.path).glob("bucket=*/part-*")
    corrupt_files(
        path
        for path in part_files
        if 42 not in pq.ParquetFile(path).read()["key"].to_pylist()
    )
    corrupt_files(Path(table.folder.path).glob("commit=*/part-*"))
    matches_df = make_key_index(table).matching(keys(spark, [42]))
    assert (
        segment.buckets == 8
        and collect_tuples(matches_df) == [(42,)]
        and "SortMergeJoin" not in physical_plan(matches_df)
    )


def test_incomplete_segment_is_rebuilt_and_large_probe_is_not_broadcast(
    spark, table, without_broadcast
):
    for new_keys in (range(20), range(20, 50)):
        table.append(keys(spark, new_keys))
        (segment,) = make_key_index(table).catch_up()
    (Path(segment.commit.path) / "_SUCCESS").unlink()
    matches_df = make_key_index(table).matching(keys(spark, range(10, 60)))
    assert collect_tuples(matches_df) == list(
        zip(range(10, 50))
    ) and "Broadcast" not in physical_plan(matches_df)


def test_merge_deduplicates_per_output_file_without_rereading_indexed_text(
    spark, tmp_path
):
    store = PairStore(spark, str(tmp_path))
    store.append(
        pairs(spark, "ab").union(pairs(spark, "c", 2, output_file="")), "first"
    )
    store.output_index.catch_up()
    corrupt_files(tmp_path.glob("commit=*/output_file=*/part-*"))
    assert (
        merge_new_outputs(
            pairs(spark, "Acd", 10).union(pairs(spark, "ac", 20, "")), store, "second"
        )
        == 3
    )
    assert (
        merge_new_outputs(
            pairs(spark, "abcd", 30), PairStore(spark, str(tmp_path)), "third"
        )
        == 0
    )


def test_merge_accounts_for_deleted_and_externally_added_rows(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    store.append(pairs(spark, "ab"), "first")
    store.output_index.catch_up()
    store.keep_only(store.pairs().where("pair_id = 0"))
    pq.write_table(
        pa.table({"instruction": ["Why so?"], "output": [make_answer("c")]}),
        tmp_path / "a.parquet",
    )
    store = PairStore.continuing(spark, str(tmp_path), "a.parquet")
    merge_new_outputs(pairs(spark, "abcd", 10), store, "second")
    assert collect_tuples(store.appended(), "pair_id") == [(0,), (11,), (13,)]
