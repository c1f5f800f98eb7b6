"""Tests for the train/validation split and the training files written to disk. All chat messages are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from pairmill.errors import DatasetError
from pairmill.plans.preparation import (
    SPLIT_FOLDERS,
    clean_and_prepare,
    pairs_to_texts,
    prepare,
    prepare_folder,
    get_rejects_table,
)
from pairmill.sources.chat_files import read_chat_files
from pairmill.sources.store import PairStore
from tests.support import (
    to_multiset,
    group_rows,
    read_jsonl_records,
    make_answer,
    spark_settings,
    collect_tuples,
)


def _make_texts(spark, count):
    return pairs_to_texts(
        spark.range(count).selectExpr(
            "id", "string(id) as instruction", "'Answer' as output"
        ),
        "id",
    )


def test_shuffled_record_order_is_preserved_across_part_files(spark, tmp_path):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prepared = prepare(_make_texts(spark, 500), str(tmp_path), 0.3)
    train, valid = (
        read_jsonl_records(f"{prepared.folder}/split={split}")
        for split in ("train", "valid")
    )
    assert (len(train), len(valid)) == (prepared.train, prepared.valid) == (350, 150)
    assert [record["messages"][0]["content"] for record in train + valid] == [
        text for _, text in collect_tuples(prepared.records, "seq", "user_text")
    ]


def test_prepare_scans_input_twice_and_writes_each_dataset_in_order(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    texts_df = _make_texts(spark, 3000).withColumn(
        "data_dir", expr("if(row_id % 2 = 0, 'big', concat('d', row_id % 80))")
    )
    prepared = prepare(
        texts_df.mapInArrow(count_rows, texts_df.schema),
        str(tmp_path),
        0,
        by=["data_dir"],
    )
    assert rows_read.value == 2 * 3000
    assert (
        max(
            size
            for _, size in prepared.records.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 3000 / 3
    )
    for name, records in group_rows(
        prepared.records.orderBy("seq").collect(), "data_dir"
    ).items():
        written_records = read_jsonl_records(
            tmp_path / f"data_dir={name}" / "split=train"
        )
        assert [line["messages"][0]["content"] for line in written_records] == [
            record.user_text for record in records
        ]
        assert [record.seq for record in records] == list(range(1, len(records) + 1))


def test_output_paths_contain_only_latest_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for count, split_sizes in ((20, [18, 2]), (1, [1, 1]), (0, [0, 0])):
        prepare(_make_texts(spark, count), str(tmp_path))
        assert [
            len(read_jsonl_records(tmp_path / name))
            for name in SPLIT_FOLDERS
            if (tmp_path / name).is_dir()
        ] == split_sizes
        assert read_chat_files(spark, str(tmp_path)).count() == sum(split_sizes)
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert sorted(
        len(read_jsonl_records(path))
        for path in tmp_path.glob("_history/*/superseded/split=train")
    ) == [1, 18]


def test_prepare_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "split=valid").write_text("mine")
    with pytest.raises(DatasetError, match="in the way"):
        prepare(_make_texts(spark, 5), str(tmp_path))
    assert (tmp_path / "split=valid").read_text() == "mine" and not (
        tmp_path / "split=train"
    ).exists()


def test_clean_and_prepare_drops_duplicate_and_short_outputs_across_part_files(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    (data_dir / "generated.parquet").mkdir(parents=True)
    for part_index, outputs in enumerate(
        [(make_answer("a"), make_answer("b")), (make_answer("A"), "Short.")]
    ):
        lineage = {
            "instruction": "Why so?",
            "source_seed": "Why so?",
            "teacher_model": "big",
        }
        rows = [lineage | {"output": output} for output in outputs]
        pq.write_table(
            pa.Table.from_pylist(rows),
            data_dir / "generated.parquet" / f"part-{part_index}.parquet",
        )
    pq.write_table(
        pa.table({"instruction": ["Hi"], "output": ["No store."]}),
        data_dir / "by-hand.parquet",
    )
    assert prepare_folder(spark, str(data_dir), str(output_dir), 0).loaded == 5

    for _ in range(2):
        assert clean_and_prepare(spark, str(data_dir), str(output_dir), 0).loaded == 3
    answers = sorted(
        record["messages"][1]["content"]
        for record in read_jsonl_records(output_dir / "split=train")
    )
    assert answers == ["No store.", make_answer("a"), make_answer("b")]
    assert (
        PairStore.continuing(spark, str(data_dir), "generated.parquet").pairs().count()
        == 2
    )


def test_prepare_folder_writes_chat_records_and_quarantines_incomplete_rows(
    spark, tmp_path
):
    columns = {
        "Prompt": ["a", "b", "", None, "e"],
        "RESPONSE": [1, 2, 3, 4, None],
        "System": [None, "", "Be brief.", None, None],
    }
    pq.write_table(pa.table(columns), tmp_path / "tickets.parquet")
    pq.write_table(
        pa.table({"question": ["lost"], "answer": ["lost"]}), tmp_path / "quiz.parquet"
    )
    prepared = prepare_folder(
        spark, str(tmp_path), str(tmp_path / "out"), valid_split=0
    )

    assert (prepared.loaded, prepared.rejected, prepared.train, prepared.valid) == (
        6,
        3,
        3,
        3,
    )
    assert collect_tuples(
        get_rejects_table(spark, str(tmp_path / "out")).read(), "reason"
    ) == [("null_instruction",)] * 2 + [("null_output",)]
    records = read_jsonl_records(f"{prepared.folder}/split=train")
    assert records == read_jsonl_records(f"{prepared.folder}/split=valid")
    assert to_multiset(
        [(message["role"], message["content"]) for message in record["messages"]]
        for record in records
    ) == to_multiset(
        [
            [("user", "a"), ("assistant", "1")],
            [("system", ""), ("user", "b"), ("assistant", "2")],
            [("system", "Be brief."), ("user", ""), ("assistant", "3")],
        ]
    )


def test_missing_role_columns_error_lists_found_and_required_columns(spark, tmp_path):
    pq.write_table(pa.table({"text": ["a"], "label": [1]}), tmp_path / "tags.parquet")
    with pytest.raises(DatasetError, match=r"\['text', 'label'\].*instruction.*output"):
        prepare_folder(spark, str(tmp_path), str(tmp_path / "out"))
