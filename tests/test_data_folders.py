"""Tests for data folders that external tools modify during and between cleaning runs. All test data is synthetic."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, substring
from pyspark.sql.types import DataType

from pairmill.errors import DatasetError
from pairmill.plans.curation import recurate
from pairmill.plans.preparation import (
    clean_and_prepare,
    clean_data_folder,
    map_usable_folders,
    prepare_datasets,
)
from pairmill.session import create_local_df
from pairmill.sources.commits import ParquetTable
from pairmill.sources.evolving import EvolvingTable, wider_type
from pairmill.sources.export import export_store
from pairmill.sources.folders import read_data_folder
from pairmill.sources.plain_stores import PlainStores, origin
from pairmill.sources.store import PairStore, get_extra_columns
from tests.support import read_jsonl_records, make_answer, collect_tuples


def write(path, topics, **columns):
    """Write a Parquet file with one answer per topic. The topic "?" yields an answer that fails the length filter."""
    path.parent.mkdir(parents=True, exist_ok=True)
    outputs = [topic if topic == "?" else make_answer(topic) for topic in topics]
    pq.write_table(
        pa.table(
            {"instruction": ["Why so?"] * len(topics), "output": outputs, **columns}
        ),
        path,
    )


def held(spark, folder, *column_names):
    """Return the folder's row topics as one string, or as (topic, *values) tuples if column names are given."""
    dataset = read_data_folder(spark, str(folder))
    rows = collect_tuples(
        dataset.rows.select(
            substring(dataset.cell("output"), 1, 1), *map(dataset.cell, column_names)
        )
    )
    return rows if column_names else "".join(topic for (topic,) in rows)


def test_part_file_changes_after_cleaning_are_read_exactly_once(spark, tmp_path):
    folder = tmp_path / "odd [name] 50%+ü"
    store_path = folder / "a+b c.parquet"
    for name, topics in {
        "kept": "aA?",
        "same size": "b?",
        "longer": "c",
        "removed": "d",
    }.items():
        write(store_path / f"{name}.parquet", topics)
    write(folder / "single.parquet", "a?")
    original_ids = set(
        collect_tuples(read_data_folder(spark, str(folder)).rows, "row_id")
    )
    assert clean_data_folder(spark, str(folder))["kept"] == 5
    cleaned_df = read_data_folder(spark, str(folder)).rows
    assert set(collect_tuples(cleaned_df, "row_id")) < original_ids and all(
        "_cleaned" in path for path in cleaned_df.inputFiles()
    )

    write(store_path / "day=2" / "kept.parquet", "ae?")
    write(store_path / "same size.parquet", "f?")
    os.utime(store_path / "same size.parquet", (1, 1))
    write(store_path / "longer.parquet", "cg")
    (store_path / "removed.parquet").unlink()
    write(folder / "new.parquet", "h")
    assert held(spark, folder) == "??aaacefgh"
    counts = clean_data_folder(spark, str(folder))
    assert (held(spark, folder), counts["short_output"], counts["exact_duplicate"]) == (
        "aacefgh",
        2,
        1,
    )
    assert ("a+b c.parquet/kept.parquet:0",) in collect_tuples(
        read_data_folder(spark, str(folder)).rows, "row_id"
    )


def test_cleaning_is_atomic_and_preserves_late_arriving_files(spark, tmp_path):
    write(tmp_path / "a.parquet" / "first.parquet", "ab")
    stores = PlainStores(spark, str(tmp_path))
    (layout,) = stores.layouts()
    retained_df = layout.rows.where("row = 0").select(origin().alias("origin"))
    write(tmp_path / "a.parquet" / "late.parquet", "cd")
    with pytest.raises(Exception, match="made-up crash"):
        stores.keep_only(retained_df.where("raise_error('made-up crash') is null"))
    assert held(spark, tmp_path) == "abcd"
    stores.keep_only(retained_df)
    assert held(spark, tmp_path) == "acd"


def test_cleaning_preserves_values_and_types_across_conflicting_schemas(
    spark, tmp_path
):
    write(
        tmp_path / "a.parquet" / "0.parquet",
        "a?",
        rating=[5, 1],
        part=[date(2025, 3, 1), None],
        tags=[["x"], []],
    )
    write(
        tmp_path / "a.parquet" / "1.parquet",
        "b",
        rating=["good"],
        Rating=[1.5],
        **{"a.`b": ["odd"]},
    )
    pq.write_table(
        pa.table({"prompt": ["Lost?"], "output": [make_answer("c")]}),
        tmp_path / "b.parquet",
    )
    (tmp_path / "still empty.parquet").mkdir()
    column_names = ("rating", "Rating", "part", "tags", "a.`b")
    rows_before = held(spark, tmp_path, *column_names)
    assert clean_data_folder(spark, str(tmp_path))["incomplete"] == 1
    assert held(spark, tmp_path, *column_names) == rows_before[1:3]
    assert rows_before[1:3] == [
        ("a", "5", None, "2025-03-01", "[x]", None),
        ("b", "good", "1.5", None, None, "odd"),
    ]
    first_layout = PlainStores(spark, str(tmp_path)).layouts()[0]
    assert collect_tuples(
        first_layout.rows.select(*map(first_layout.cell, ("rating", "part", "tags")))
    ) == [(5, date(2025, 3, 1), ["x"])]
    incomplete_df = ParquetTable(
        spark, str(tmp_path / "_incomplete"), "part string, reason string"
    ).read()
    assert collect_tuples(incomplete_df, "part", "reason") == [
        ("b.parquet", "null_instruction")
    ]


def test_training_files_and_export_include_system_messages_and_new_part_files(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"

    def add_part_file(name, topics):
        lineage = {
            column: list(topics)
            for column in ("system", "source_seed", "teacher_model", "batch_id")
        }
        write(data_dir / "generated.parquet" / name, topics, **lineage)

    def prepare_and_get_system_messages():
        clean_and_prepare(spark, str(data_dir), str(output_dir), 0)
        records = read_jsonl_records(output_dir / "split=train")
        return sorted(
            turn["content"]
            for record in records
            for turn in record["messages"]
            if turn["role"] == "system"
        )

    add_part_file("0.parquet", "abA?")
    write(data_dir / "by-hand.parquet", "hH")
    clean_data_folder(spark, str(data_dir))
    store = PairStore.continuing(spark, str(data_dir), "generated.parquet")
    new_df = store.pairs().withColumns(
        {"system": lit("own"), "output": expr("replace(output, 'a-', 'z-')")}
    )
    store.append(
        new_df.withColumn("pair_id", col("position.origin.row")),
        "run",
        further=["system"],
    )
    add_part_file("1.parquet", "cB")
    assert (
        prepare_and_get_system_messages() == ["a", "b", "c", "own"]
        and held(spark, data_dir) == "abchz"
    )

    store = PairStore.in_folder(spark, str(data_dir))
    store.compact()
    export_store(store, str(tmp_path / "export"))
    exported = (
        pq.read_table(tmp_path / "export" / "generated.parquet")
        .sort_by("row_no")
        .to_pydict()
    )
    assert (exported["system"], exported["batch_id_"]) == (
        ["a", "b", "c", "own"],
        ["a", "b", "c", None],
    )


def test_prepare_datasets_logs_and_skips_unusable_folders(spark, tmp_path, caplog):
    write(tmp_path / "good" / "a.parquet", "ab")
    (tmp_path / "tagged").mkdir()
    pq.write_table(pa.table({"text": ["a"]}), tmp_path / "tagged" / "a.parquet")
    folder_names = ["good", "tagged", "absent"]
    datasets = map_usable_folders(
        spark, lambda name: read_data_folder(spark, str(tmp_path / name)), folder_names
    )
    assert prepare_datasets(spark, datasets, str(tmp_path / "out")).loaded == 2
    assert (
        len(read_jsonl_records(tmp_path / "out" / "data_dir=good" / "split=valid")) == 1
    )
    assert (
        "absent cannot be used" in caplog.text
        and "tagged cannot be used" in caplog.text
    )
    for name in folder_names[1:]:
        with pytest.raises(DatasetError):
            clean_data_folder(spark, str(tmp_path / name))


@pytest.mark.parametrize(
    "left, right, wider",
    [
        ("int", "bigint", "bigint"),
        ("int", "double", "double"),
        ("bigint", "double", "string"),
        ("array<int>", "array<bigint>", "array<bigint>"),
        ("boolean", "int", "string"),
        ("date", "void", "date"),
    ],
)
def test_type_widening_is_lossless(spark, left, right, wider):
    left = DataType.fromDDL(left)
    right = DataType.fromDDL(right)
    assert (
        wider_type(left, right).simpleString()
        == wider_type(right, left).simpleString()
        == wider
    )


def test_columns_are_added_and_widened_without_rewriting_earlier_commits(
    spark, tmp_path
):
    table = EvolvingTable(spark, str(tmp_path), "id long")
    exprs_per_commit = [
        [],
        ["7 as score"],
        ["'Hi' as system"],
        [],
        ["5000000000 as SCORE", "array(1) as system"],
    ]
    for row_id, column_exprs in enumerate(exprs_per_commit):
        df = spark.range(row_id, row_id + 1).selectExpr(
            "id", "'unwanted' as working", *column_exprs
        )
        table.append(df, df.columns[2:])
    with pytest.raises(Exception, match="made-up crash"):
        table.append(
            spark.range(1).selectExpr(
                "id", "string(raise_error('made-up crash')) as never"
            ),
            ["never"],
        )
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("score", "bigint"),
        ("system", "string"),
    ]
    expected = [
        (0, None, None),
        (1, 7, None),
        (2, None, "Hi"),
        (3, None, None),
        (4, 5_000_000_000, "[1]"),
    ]
    assert collect_tuples(table.read()) == expected
    assert [len(commits) for _, commits in table.versions()] == [1, 1, 2, 1]
    table.replace(table.read(), ["score", "system"])
    assert (
        collect_tuples(EvolvingTable(spark, str(tmp_path), "id long").read())
        == expected
    )


def test_cleaning_and_compaction_preserve_extra_columns_despite_name_collisions(
    spark, tmp_path
):
    schema = "stored_id long, instruction string, output string, system string, verdict int, position string"
    existing_df = create_local_df(
        spark,
        [
            (1, "Why so?", make_answer("a"), "Be brief.", 5, "left"),
            (2, "Why?", "?", "", 1, ""),
        ],
        schema,
    )
    store = PairStore(spark, str(tmp_path), existing_df)
    new_df = (
        store.pairs()
        .where("pair_id = 1")
        .withColumns({"output": lit(make_answer("b")), "score": lit(0.5)})
    )
    store.append_batches(new_df, "run", further=["score"])
    recurate(store)
    store.compact()
    pairs_df = PairStore(spark, str(tmp_path)).pairs()
    assert sorted(get_extra_columns(pairs_df)) == [
        "position_",
        "score",
        "system",
        "verdict",
    ]
    expected = [(None, None, None, 0.5), ("Be brief.", 5, "left", None)]
    assert (
        collect_tuples(pairs_df, "system", "verdict", "position_", "score") == expected
    )
