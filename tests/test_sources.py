"""Tests for reading text and Parquet files from disk, using synthetic data."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairmill.errors import DatasetError
from pairmill.sources.folders import read_data_folder
from pairmill.sources.lines import read_lines
from tests.support import to_multiset, physical_plan, spark_settings, collect_tuples


def _write(path, **columns):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_read_lines_returns_path_and_line_number_for_any_line_ending(spark, tmp_path):
    mixed_path = tmp_path / "odd [1] 50% name.txt"
    gzip_path = tmp_path / "more.txt.gz"
    empty_path = tmp_path / "empty.txt"
    mixed_path.write_bytes("one\r\n\n zwö \rlast".encode())
    gzip_path.write_bytes(gzip.compress(b"packed\n"))
    empty_path.touch()
    paths = [
        str(mixed_path),
        str(tmp_path / "gone.txt"),
        str(gzip_path),
        str(empty_path),
        str(mixed_path),
    ]
    assert collect_tuples(
        read_lines(spark, paths), "file_path", "line_no", "line_text"
    ) == [
        (str(gzip_path), 1, "packed"),
        *(
            (str(mixed_path), line_no, text)
            for line_no, text in enumerate(["one", "", " zwö ", "last"], 1)
        ),
    ]
    assert read_lines(spark, [str(tmp_path / "gone.txt")]).isEmpty()


def test_read_lines_preserves_order_across_splits(spark, tmp_path):
    lines = [f"line {line_no}" + "." * (line_no % 17) for line_no in range(1, 3001)]
    (tmp_path / "big.txt").write_text("\n".join(lines))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines_df = read_lines(spark, [(tmp_path / "big.txt").as_uri()])
    assert collect_tuples(lines_df, "line_no", "line_text") == list(enumerate(lines, 1))


def test_unions_files_by_exact_column_name_regardless_of_type(spark, tmp_path):
    _write(tmp_path / "a.parquet", prompt=["p1", "p2"], output=[1, None])
    _write(tmp_path / "b.parquet", output=["o3"], Output=["O3"], **{"a.`b": [1.5]})
    _write(tmp_path / "c.parquet" / "part-0.parquet", Output=["O4"])
    _write(tmp_path / "d.parquet", system=pa.array([], pa.string()))
    _write(tmp_path / "nested" / "e.parquet", unread=["x"])
    _write(tmp_path / "f.parquet.bak", unread=["x"])
    dataset = read_data_folder(spark, str(tmp_path))
    rows = dataset.rows.collect()
    assert dataset.column_names == ["prompt", "output", "Output", "a.`b", "system"]
    assert len({row.row_id for row in rows}) == 4
    assert to_multiset(row.cells for row in rows) == to_multiset(
        [
            ("p1", "1", None, None, None),
            ("p2", None, None, None, None),
            (None, "o3", "O3", "1.5", None),
            (None, None, "O4", None, None),
        ]
    )


def test_selecting_a_cell_prunes_other_columns(spark, tmp_path):
    _write(tmp_path / "a.parquet", prompt=["p"], bulky=["b"])
    dataset = read_data_folder(spark, str(tmp_path))
    plan = physical_plan(dataset.rows.select(dataset.cell("prompt")))
    assert "ReadSchema: struct<prompt:string" in plan and "bulky" not in plan


@pytest.mark.parametrize("name", [".", "absent"])
def test_folder_without_parquet_files_raises(spark, tmp_path, name):
    (tmp_path / "pairs.csv").touch()
    with pytest.raises(DatasetError, match="no Parquet file"):
        read_data_folder(spark, str(tmp_path / name))
