"""Helpers for building input and comparing results."""

import json
import math
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from pairmill.session import create_local_df
from pairmill.sources.tables import LINES_SCHEMA, SCHEMAS, table_path


def make_answer(topic, num_words=45):
    """Build a synthetic answer of ``num_words`` words. Answers on different topics have no words in common."""
    return " ".join(f"{topic}-{i}" for i in range(num_words))


def make_lines_df(spark, lines_by_path):
    """Build a lines DataFrame from ``{path: [text, ...]}``."""
    lines = [
        (path, line_no, text)
        for path, texts in lines_by_path.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return create_local_df(
        spark, [(1000 - i, *line) for i, line in enumerate(lines)], LINES_SCHEMA
    )


def read_table_rows(data_dir, table_name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def read_distinct_pairs(data_dir):
    """Return the ``raw_pairs`` rows, deduplicated and sorted by ``pair_id``."""
    pairs_by_id = {
        pair.pair_id: pair for pair in read_table_rows(data_dir, "raw_pairs")
    }
    return [pairs_by_id[pair_id] for pair_id in sorted(pairs_by_id)]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"create view {name} as from '{table_path(data_dir, name)}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return [SimpleNamespace(**dict(zip(columns, row))) for row in rows]


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to ten significant digits and treating NaNs as equal."""
    return Counter(
        tuple(
            f"{value + 0.0:.10g}" if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def sort_rows(rows):
    """Return rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, key)].append(row)
    return groups


def assert_uniform(counts, num_categories):
    """Assert that every category occurs and the counts pass a chi-squared uniformity test with a loose threshold."""
    expected = sum(counts.values()) / num_categories
    assert len(counts) == num_categories
    assert sum(
        (count - expected) ** 2 / expected for count in counts.values()
    ) < num_categories + 6 * math.sqrt(2 * num_categories)


def read_jsonl_records(directory):
    """Read the records from a directory's JSONL part files, in the order a trainer would read them."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
