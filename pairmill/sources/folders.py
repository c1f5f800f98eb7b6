"""Read a folder of Parquet files with different schemas and union them by case-sensitive column name."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit

from pairmill.errors import DatasetError
from pairmill.session import create_empty_df
from pairmill.sources.evolving import quoted
from pairmill.sources.manifest import top_level_entry
from pairmill.sources.plain_stores import ORDER_COLUMN, PlainStores
from pairmill.sources.store import PAIR_COLUMNS, PairStore, get_extra_columns


@dataclass(frozen=True)
class Dataset:
    """Rows with a ``row_id`` and a ``cells`` array of string values, in the order of ``column_names``.

    Values are stored by position because ``Output`` and ``output`` are distinct here, while Spark resolves names
    case-insensitively. Column pruning still applies when individual cells are selected.
    """

    column_names: list[str]
    rows: DataFrame

    def cell(self, name: str | None) -> Column:
        """Return the named column, or a null string literal if it does not exist."""
        if name not in self.column_names:
            return lit(None).cast("string")
        return col("cells")[self.column_names.index(name)]


def read_data_folder(
    spark: SparkSession, data_dir: str, key: str = ORDER_COLUMN
) -> Dataset:
    """Union the top-level ``*.parquet`` entries in ``data_dir`` with the folder's pair store, if it has one.

    An entry is a single file or a Spark-style folder of part files. Other subfolders and rows removed by cleaning
    are skipped. For plain Parquet rows, ``row_id`` is ``<entry>:<key>`` if the ``key`` column is non-null and
    ``<part>:<row index>`` otherwise; it is stable across cleaning runs.
    """
    plain_stores = PlainStores(spark, data_dir, key=key)
    pair_store = PairStore(spark, data_dir)
    pairs_df = pair_store.pairs() if pair_store.folder.current() else None
    store_columns = (
        [] if pairs_df is None else [*PAIR_COLUMNS, *get_extra_columns(pairs_df)]
    )
    column_names = list(dict.fromkeys([*plain_stores.column_names, *store_columns]))
    if not (plain_stores.names or store_columns):
        raise DatasetError(f"There is no Parquet file in {data_dir}.")

    dfs = [create_empty_df(spark, "row_id string, cells array<string>")]
    for layout in plain_stores.layouts():
        row_id = coalesce(
            concat(top_level_entry("part"), lit(":"), layout.text(key)),
            expr("part || ':' || row"),
        )
        dfs.append(layout.rows.select(row_id, array(*map(layout.text, column_names))))
    if pairs_df is not None:
        cells_sql = ", ".join(
            f"string({quoted(name) if name in store_columns else 'null'})"
            for name in column_names
        )
        dfs.append(pairs_df.selectExpr("string(position)", f"array({cells_sql})"))
    return Dataset(column_names, reduce(DataFrame.union, dfs))
