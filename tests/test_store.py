"""Tests for commit folders and the pair store under crashes and replays, using synthetic pairs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import element_at, expr, lit

from pairmill.errors import SettingsError
from pairmill.operators.seeds import done_seeds
from pairmill.plans.curation import merge_new_outputs, recurate
from pairmill.session import create_local_df
from pairmill.sources.commits import ParquetTable
from pairmill.sources.export import export_store, read_export
from pairmill.sources.store import PairStore
from pairmill.sources.tables import SCHEMAS
from tests.support import to_multiset, physical_plan, make_answer, collect_tuples

CRASH_EXPR = "if(pair_id = 5, raise_error('made-up crash'), output)"


def _make_batches(spark, first_batch_id, last_batch_id):
    return spark.range(
        first_batch_id * 2, last_batch_id * 2 + 2, numPartitions=3
    ).selectExpr(
        "id as pair_id",
        "id div 2 as batch_id",
        "1L as experiment_id",
        "'Why so?' as instruction",
        f"concat(id % 5, ' {make_answer('a')}') as output",
        "string(null) as source_seed",
        "'big' as teacher_model",
        "'a.parquet' as output_file",
    )


@pytest.fixture
def earlier(spark):
    rows = [
        (1, "a.parquet", "Why so?", f"0 {make_answer('A')}", None, None),
        (2, "b.parquet", "Why so?", "short", "A seed", ""),
    ]
    return create_local_df(spark, rows, SCHEMAS["stored_pairs"])


def test_reading_missing_store_returns_empty_without_creating_it(spark, tmp_path):
    assert done_seeds(PairStore(spark, str(tmp_path / "none")).pairs()).collect() == []
    assert not list(tmp_path.iterdir())


def test_append_batches_is_idempotent_per_run(spark, tmp_path):
    store = PairStore(spark, str(tmp_path / "odd [name] {x}"))
    assert store.append_batches(_make_batches(spark, 0, 2), "run") == 6
    assert store.append_batches(_make_batches(spark, 1, 4), "run") == 4
    assert store.append_batches(_make_batches(spark, 0, 4), "run") == 0
    assert collect_tuples(store.pairs(), "pair_id", "source_seed") == [
        (pair_id, "") for pair_id in range(10)
    ]
    assert store.append_batches(_make_batches(spark, 0, 0), "another-run") == 2


def test_failed_or_incomplete_append_is_ignored_and_can_be_retried(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    store.append_batches(_make_batches(spark, 0, 0), "run")
    with pytest.raises(Exception, match="made-up crash"):
        store.append_batches(
            _make_batches(spark, 1, 3).withColumn("output", expr(CRASH_EXPR)), "run"
        )
    store.append_batches(_make_batches(spark, 1, 2), "run")
    (Path(store.folder.current()[-1].path) / "_SUCCESS").unlink()
    assert collect_tuples(store.pairs(), "pair_id") == [(0,), (1,)]

    assert store.append_batches(_make_batches(spark, 0, 3), "run") == 6
    assert store.pairs().count() == 8


def test_merge_inserts_only_outputs_missing_from_target_file(spark, tmp_path, earlier):
    store = PairStore(spark, str(tmp_path), earlier)
    assert merge_new_outputs(_make_batches(spark, 0, 4), store, "run") == 4
    assert merge_new_outputs(_make_batches(spark, 0, 4), store, "run") == 0
    assert collect_tuples(store.appended(), "pair_id") == [(1,), (2,), (3,), (4,)]


def test_recurate_deduplicates_outputs_keeping_earliest_row_unchanged(
    spark, tmp_path, earlier
):
    store = PairStore(spark, str(tmp_path), earlier)
    store.append(_make_batches(spark, 3, 3), "run")
    store.append(_make_batches(spark, 0, 1), "run")
    with pytest.raises(Exception, match="made-up crash"):
        store.keep_only(store.pairs().where("raise_error('made-up crash') is null"))
    assert store.pairs().count() == 8

    outcomes_df = recurate(store)
    assert collect_tuples(outcomes_df.where("reopens_seed"), "output_file", "fate") == [
        ("b.parquet", "short_output")
    ]
    assert collect_tuples(store.pairs(), "append_no", "pair_id", "source_seed") == [
        (0, 1, None),
        (1, 6, ""),
        (1, 7, ""),
        (2, 3, ""),
    ]
    assert collect_tuples(recurate(store), "fate") == [("kept",)] * 4


def test_multi_commit_append_stays_idempotent_after_compaction_and_recuration(
    spark, tmp_path, earlier
):
    store = PairStore(spark, str(tmp_path), earlier)
    assert store.append_batches(_make_batches(spark, 0, 8), "run", commits=3) == 18
    assert collect_tuples(
        store.appended().select("append_no", "batch_id").distinct()
    ) == [(i // 3 + 1, i) for i in range(9)]
    rows_before = to_multiset(store.pairs().collect())
    store.compact()
    assert (
        to_multiset(store.pairs().collect()) == rows_before
        and len(store.pairs().inputFiles()) == 2
    )
    recurate(store)
    assert store.append_batches(_make_batches(spark, 0, 9), "run", commits=3) == 2


def test_export_writes_plain_parquet_and_replaces_previous_export(
    spark, tmp_path, earlier
):
    store = PairStore(spark, str(tmp_path / "store"), earlier)
    export_dir = tmp_path / "export"
    export_store(store, str(export_dir))
    (export_dir / "notes.txt").write_text("mine")
    edge_case_names = element_at(
        lit(["a.parquet", "../up", "_hidden", ""]), expr("int(pair_id) + 1")
    )
    store.append(
        _make_batches(spark, 0, 1).withColumn("output_file", edge_case_names), "run"
    )
    store.keep_only(store.pairs().where("output_file != 'b.parquet'"))
    export_store(store, str(export_dir))
    entries = {path.name for path in export_dir.iterdir()}
    assert entries == {
        "a.parquet",
        "%2E.%2Fup",
        "%5Fhidden",
        "%",
        "notes.txt",
        "_history",
    }
    assert pq.read_table(
        export_dir / "a.parquet", columns=["row_no", "teacher_model"]
    ).to_pylist() == [
        {"row_no": 1, "teacher_model": None},
        {"row_no": 2, "teacher_model": "big"},
    ]
    assert read_export(spark, str(export_dir)).count() == 5
    with pytest.raises(SettingsError, match="own folder"):
        export_store(store, str(tmp_path / "store"))


def test_output_file_filter_prunes_partitions(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    store.append(_make_batches(spark, 0, 1), "run")
    assert "PartitionFilters: []" not in physical_plan(
        store.pairs().where("output_file = 'a.parquet'")
    )


def test_append_is_idempotent_per_label_and_replace_retains_obsolete_commits(
    spark, tmp_path
):
    table = ParquetTable(spark, str(tmp_path), "id long")
    assert [table.append(spark.range(3), "load-1") for _ in range(2)] == [3, 0]
    table.replace(table.read().where("id > 0"))
    assert table.append(spark.range(3), "load-1") == 0
    assert collect_tuples(table.read(), "id") == [(1,), (2,)]
    assert table.read(table.folder.obsolete()).count() == 3
    with pytest.raises(SettingsError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_large_append_is_split_into_commits_at_batch_boundaries(spark, tmp_path):
    store = PairStore(spark, str(tmp_path))
    cores = spark.sparkContext.defaultParallelism
    batches_df = _make_batches(spark, 1, 4 * cores).withColumn("range", lit("kept"))
    assert (
        store.append_batches(batches_df, "run", further=["range"], pairs_per_core=2)
        == 8 * cores
    )
    batch_counts = collect_tuples(
        store.pairs().groupBy("batch_id", "append_no", "range").count()
    )
    assert batch_counts == [
        (i + 1, i // cores + 1, "kept", 2) for i in range(4 * cores)
    ]
