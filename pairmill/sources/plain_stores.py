"""Read and clean the plain Parquet stores that external tools write to a data folder.

A store is a ``*.parquet`` file or a folder of part files. Cleaning never modifies it. Retained rows are written
to ``<folder>/_cleaned`` with all their columns, in the same commit as the manifest of the part files that were read.
Later reads use those rows instead of the source files, as long as the files remain unchanged:

- an added file is read directly until the next cleaning run ingests it;
- a replaced file is read again, and its previously cleaned rows are excluded;
- a removed file's cleaned rows are excluded.

Every row currently in the folder is therefore read exactly once, unless cleaning has removed it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from pairmill.operators.skew import LookupTable
from pairmill.reporting import log
from pairmill.session import create_local_df, create_empty_df
from pairmill.sources.commits import Commit, CommitFolder
from pairmill.sources.files import list_names_descending, verbatim
from pairmill.sources.layouts import Layout, ParquetFolder, merge_compatible_layouts
from pairmill.sources.manifest import (
    MANIFEST_SCHEMA,
    ManifestDiff,
    top_level_entry,
    listing,
)

ORDER_COLUMN = "stored_id"


def origin() -> Column:
    """Return a row identifier for layouts that is stable across cleaning runs and sorts in ingestion order."""
    return struct("arrival", "part", "row")


@dataclass(frozen=True)
class _Snapshot:
    """The manifest and cleaned rows of files unchanged since the last cleaning run, plus the rows of all others."""

    manifest: DataFrame
    cleaned: list[Layout]
    fresh: list[Layout]


class PlainStores:
    """A snapshot of the stores in ``folder``, taken on first read and optionally restricted to ``names``.

    Files that arrive later are left to the next reader, so cleaning never ingests a file it has not evaluated.
    If a store has the integer column ``key``, that column defines its row order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Sequence[str] | None = None,
        key: str = ORDER_COLUMN,
    ) -> None:
        self._spark = spark
        self.folder = folder.rstrip("/")
        self.key = key
        self.names = sorted(
            list_names_descending(spark, folder, "*.parquet")
            if names is None
            else names
        )
        self._is_own = (
            lit(True) if names is None else top_level_entry("part").isin(self.names)
        )
        self._files, self._commits = ParquetFolder(spark, self.folder), CommitFolder(
            spark, f"{self.folder}/_cleaned"
        )

    @cached_property
    def _schemas(self) -> list[tuple[Sequence[str], StructType]]:
        return list(self._files.schemas(self.names))

    @property
    def column_names(self) -> list[str]:
        """The column names of all current part files, including empty files, in order of first appearance."""
        return list(
            dict.fromkeys(name for _, schema in self._schemas for name in schema.names)
        )

    def layouts(self) -> list[Layout]:
        """Return layouts for the rows retained by the last cleaning run and for the files it has not processed."""
        cleaned_layouts = (
            replace(layout, rows=layout.rows.where(self._is_own))
            for layout in self._snapshot.cleaned
        )
        return [*cleaned_layouts, *self._snapshot.fresh]

    def keep_only(self, origins_df: DataFrame) -> None:
        """Retain only rows whose :func:`origin` is in ``origins_df.origin``. Readers see all rows until the commit."""
        self._rewrite(
            lambda df: df.join(
                origins_df.select("origin"), origin() == col("origin"), "left_semi"
            )
        )

    def compact(self) -> None:
        """Compact the rows into a few evenly sized files for subsequent reads."""
        self._rewrite(lambda df: df.hint("rebalance"))

    @cached_property
    def _snapshot(self) -> _Snapshot:
        if commits := self._commits.current():
            return self._snapshot_since(commits[-1])
        new_layouts = [
            self._files.scan(paths, schema, arrival=0)
            for paths, schema in self._schemas
        ]
        return _Snapshot(create_empty_df(self._spark, MANIFEST_SCHEMA), [], new_layouts)

    def _snapshot_since(self, commit: Commit) -> _Snapshot:
        spark = self._spark
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(verbatim(commit.path))
        schemas = self._commits.note(commit).items()
        cleaned = [
            Layout.read(spark, StructType.fromJson(schema), commit.attached(name))
            for name, schema in schemas
        ]
        changes = ManifestDiff.between(
            manifest_df.where(self._is_own), listing(spark, self.folder, self.names)
        )
        if changes.gone:
            log.warning(
                "%d parts in %s were replaced or removed after cleaning.",
                len(changes.gone),
                self.folder,
            )
            stale_parts = LookupTable(
                create_local_df(spark, list(zip(changes.gone)), "part string")
            )

            def exclude_stale_parts(df: DataFrame, *salt_cols: str) -> DataFrame:
                return stale_parts.join(
                    df, ["part"], "left_anti", spread_by=salt_cols
                ).select(*df.columns)

            manifest_df = exclude_stale_parts(manifest_df, "part")
            cleaned = [
                replace(layout, rows=exclude_stale_parts(layout.rows, "row"))
                for layout in cleaned
            ]
        new_layouts = []
        for paths, schema in self._schemas:
            path_set = set(paths)
            if new_parts := [
                part
                for part in changes.fresh
                if part in path_set or part.partition("/")[0] in path_set
            ]:
                new_layouts.append(
                    self._files.scan(new_parts, schema, arrival=commit.number)
                )
        return _Snapshot(manifest_df, cleaned, new_layouts)

    def _rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the selected stores and commit the result.

        The manifest is built from the same scans that are rewritten. Cleaned rows of other stores are carried over.
        """
        snapshot = self._snapshot
        selected = (
            replace(layout, rows=transform(layout.rows))
            for layout in merge_compatible_layouts(self.layouts())
        )
        unselected = (
            replace(layout, rows=layout.rows.where(~self._is_own))
            for layout in snapshot.cleaned
        )
        layouts = {
            f"rows{i}": layout
            for i, layout in enumerate(
                merge_compatible_layouts([*selected, *unselected])
            )
        }
        new_manifest_dfs = (
            layout.rows.select(*snapshot.manifest.columns).distinct()
            for layout in snapshot.fresh
        )
        self._commits.commit(
            reduce(DataFrame.union, new_manifest_dfs, snapshot.manifest).write.format(
                "parquet"
            ),
            since=0,
            note={name: layout.schema.jsonValue() for name, layout in layouts.items()},
            **{name: layout.named_rows() for name, layout in layouts.items()},
        )
        del self._schemas, self._snapshot
