"""Output folders with atomic commits.

Every write goes to a new subfolder, ``commit=<number>-<kind>[-<label>]``, and becomes visible once Spark has
written its ``_SUCCESS`` marker. An ``add`` commit appends data, a ``new`` commit supersedes all earlier
commits, and a ``since<n>`` commit supersedes those from number n on. Nothing is renamed, overwritten or
deleted, so a crash cannot corrupt existing data, even on object stores. A folder supports one writer at a time.

A commit can include *attachments* (auxiliary tables) and a *note* (a small JSON metadata file). These are written
to its subfolder first, so they become visible atomically with the commit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from pairmill.errors import SettingsError
from pairmill.session import create_empty_df
from pairmill.sources.files import (
    list_names_descending,
    read_json,
    verbatim,
    write_json,
)

_COMMIT_NAME_PATTERN = re.compile(
    r"commit=(\d+)-(add|new|since\d+)(?:-([\w.-]+))?", re.ASCII
)
_FINISHED = "_SUCCESS"
_ATTACHED = "_attached"
_NOTE = "_note.json"


@dataclass(frozen=True)
class Commit:
    """A single write: its subfolder, its sequence number, the first commit number it covers, and its label."""

    path: str
    number: int
    since: int
    label: str

    @property
    def replaces(self) -> bool:
        """Whether this commit supersedes all earlier commits."""
        return self.since == 0

    def attached(self, name: str) -> str:
        """Return the path of the named attachment, escaped for Spark readers."""
        return verbatim(f"{self.path}/{_ATTACHED}/{name}")


class CommitFolder:
    """Manages the commits under one path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _begun(self, pattern: str = "commit=*", holding: str = "") -> Iterator[Commit]:
        """Yield the matching commits, including incomplete ones, newest first."""
        names = list_names_descending(self.spark, self.path, pattern, holding)
        for match in filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, names)):
            since = {"add": match[1], "new": 0}.get(
                match[2], match[2].removeprefix("since")
            )
            yield Commit(
                f"{self.path}/{match[0]}", int(match[1]), int(since), match[3] or ""
            )

    def current(self) -> list[Commit]:
        """Return the completed commits that make up the current snapshot, oldest first."""
        visible: list[Commit] = []
        for commit in self._begun(holding=_FINISHED):
            if not visible or commit.number < visible[-1].since:
                visible.append(commit)
            if visible[-1].replaces:
                break
        return visible[::-1]

    def attachment(self, name: str, schema: str, since: int = 0) -> DataFrame:
        """Read the attachment ``name`` from the current commits numbered ``since`` or later."""
        with_attachment = {
            commit
            for commit in self._begun(holding=f"{_ATTACHED}/{name}")
            if commit.number >= since
        }
        paths = [
            commit.attached(name)
            for commit in self.current()
            if commit in with_attachment
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def note(self, commit: Commit) -> Any:
        """Read a commit's JSON metadata, which must exist."""
        return read_json(self.spark, f"{commit.path}/{_NOTE}")

    def noted(self) -> set[Commit]:
        """Return the commits that have JSON metadata, including incomplete ones."""
        return set(self._begun(holding=_NOTE))

    def obsolete(self) -> list[Commit]:
        """Return superseded and abandoned commits. No new reader needs them, so a retention job may delete them."""
        visible = self.current()
        latest_number = visible[-1].number if visible else 0
        return [
            commit
            for commit in self._begun()
            if commit.number < latest_number and commit not in visible
        ]

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with this label, if any, even if it has been superseded."""
        completed = self._begun(f"commit=*-{verbatim(label)}", _FINISHED)
        return next((commit for commit in completed if commit.label == label), None)

    def next_number(self) -> int:
        return next((commit.number for commit in self._begun()), 0) + 1

    def commit(
        self,
        writer: DataFrameWriter,
        label: str = "",
        *,
        since: int | None = None,
        note: Any = None,
        **attachments: DataFrame,
    ) -> str:
        """Run ``writer`` as the next commit and return its path. It supersedes the commits from ``since`` on."""
        kind = {None: "add", 0: "new"}.get(since, f"since{since}")
        name = f"commit={self.next_number():010d}-{kind}" + (label and f"-{label}")
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise SettingsError(
                f"The label {label!r} may only hold letters, digits, '_', '.' and '-'."
            )
        path = f"{self.path}/{name}"
        if note is not None:
            write_json(self.spark, f"{path}/{_NOTE}", note)
        for attachment_name, attachment_df in attachments.items():
            attachment_df.write.parquet(f"{path}/{_ATTACHED}/{attachment_name}")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            path, mode="error" if note is None and not attachments else "append"
        )
        return path

    def commit_rows(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
        **commit_kwargs: Any,
    ) -> int:
        """Commit ``rows`` as Parquet and return the row count. Extra keyword arguments go to :meth:`commit`."""
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.format(
            "parquet"
        )
        self.commit(writer.partitionBy(*partition_by), label, **commit_kwargs)
        return observation.get["rows"]


class ParquetTable:
    """A Parquet table with a declared schema, stored in a commit folder. It reads as empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.folder = CommitFolder(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    @classmethod
    def like(cls, rows: DataFrame, path: str) -> ParquetTable:
        """Return the table at ``path``, using the schema of ``rows``."""
        return cls(
            rows.sparkSession,
            path,
            ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes),
        )

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, or the current snapshot. The extra ``commit`` column sorts in commit order."""
        spark = self.folder.spark
        schema = f"{self._schema}, commit string"
        commits = self.folder.current() if commits is None else commits
        if not commits:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(verbatim(commit.path) for commit in commits))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of ``rows`` to match the table schema, filling missing columns with null."""
        input_columns = set(rows.columns)
        schema = StructType.fromDDL(self._schema)
        projected = rows.selectExpr(
            *(
                name if name in input_columns else f"null as {name}"
                for name in schema.names
            )
        )
        return projected.selectExpr(
            *(
                f"cast({field.name} as {field.dataType.simpleString()})"
                for field in schema
            )
        )

    def append(self, rows: DataFrame, label: str = "", **attachments: DataFrame) -> int:
        """Append ``rows`` and return the number written. The write is skipped if ``label`` was already committed."""
        return (
            0
            if label and self.folder.find(label)
            else self._write(rows, label, attachments, since=None)
        )

    def replace(self, rows: DataFrame, since: int = 0, **attachments: DataFrame) -> int:
        """Replace all commits from ``since`` on and return the row count. ``rows`` may derive from this table."""
        return self._write(rows, "", attachments, since=since)

    def _write(
        self,
        rows: DataFrame,
        label: str,
        attachments: Mapping[str, DataFrame],
        *,
        since: int | None,
    ) -> int:
        return self.folder.commit_rows(
            self.conform(rows), self._partition_by, label, since=since, **attachments
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the Parquet table at ``path`` with ``rows``, and read them back."""
    table = ParquetTable.like(rows, path)
    table.replace(rows)
    return table.read().drop("commit")
