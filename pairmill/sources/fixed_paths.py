"""Publish output at fixed paths for readers that do not support commit folders.

A job stages a complete new version under ``<folder>/_history`` and then renames each entry to its final path.
Superseded entries are archived in the history, so nothing is deleted or overwritten. A marker file identifies
the entries the job owns; everything else in the folder is left untouched.

Before any entry is moved, a publication record listing all entries of the new version is written. All old entries are
archived before the first new one is published, so two versions are never visible together, such as a new training
set with an old validation set. A crash can leave entries missing; :func:`recover` or the next job completes the
publication from its record. On object stores a rename is a copy, so its cost grows with the data size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrameWriter, SparkSession

from pairmill.errors import DatasetError
from pairmill.sources.commits import CommitFolder
from pairmill.sources.files import (
    exists,
    move,
    list_names_descending,
    read_json,
    touch,
    write_json,
)

_RECORD = "_publication.json"
_PUBLISHED = "_published"


def _history(spark: SparkSession, folder: str) -> CommitFolder:
    return CommitFolder(spark, f"{folder}/_history")


def _find_incomplete_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the version that has a publication record but is not fully published, if any."""
    for commit in _history(spark, folder).current():
        if exists(spark, f"{commit.path}/{_RECORD}") and not exists(
            spark, f"{commit.path}/{_PUBLISHED}"
        ):
            return commit.path
    return None


def _finalize_version(spark: SparkSession, folder: str, version: str) -> None:
    """Apply a version's publication record. Safe to retry after a crash, as entries already moved are skipped."""
    record = read_json(spark, f"{version}/{_RECORD}")
    entries = record["entries"]
    staged_partitions = set(list_names_descending(spark, version, "*=*"))
    pending_entries = {
        name: partition
        for name, partition in entries.items()
        if partition in staged_partitions
    }
    for name in sorted(list_names_descending(spark, folder, "*", record["marker"])):
        if name in pending_entries or name not in entries:
            move(spark, f"{folder}/{name}", f"{version}/superseded/{name}")
    for name, partition in sorted(pending_entries.items()):
        move(spark, f"{version}/{partition}", f"{folder}/{name}")
    touch(spark, f"{version}/{_PUBLISHED}")


def recover(spark: SparkSession, folder: str) -> bool:
    """Complete an interrupted publication to ``folder`` without recomputing data. Return whether one was found."""
    folder = folder.rstrip("/")
    if version := _find_incomplete_version(spark, folder):
        _finalize_version(spark, folder, version)
    return bool(version)


class FixedPathPublisher:
    """Publishes and lists the top-level entries of ``folder`` owned by jobs of one ``kind``."""

    def __init__(self, spark: SparkSession, folder: str, kind: str) -> None:
        self._spark = spark
        self.folder = folder.rstrip("/")
        self._marker = f"_{kind}"

    def paths(self) -> list[str]:
        """Return the paths of the current entries. Raises :class:`DatasetError` if a publication is incomplete."""
        if _find_incomplete_version(self._spark, self.folder):
            raise DatasetError(
                f"The last publication to {self.folder} is unfinished; wait for it, or recover it."
            )
        names = list_names_descending(self._spark, self.folder, "*", self._marker)
        return [f"{self.folder}/{name}" for name in sorted(names)]

    def publish(
        self,
        writer: DataFrameWriter,
        name_fn: Callable[[str], str] = str,
        always: Iterable[str] = (),
    ) -> None:
        """Run a partitioned write and publish its top-level partitions as the current entries.

        ``name_fn`` maps a partition directory name (``column=value``) to an entry name. Partitions listed
        in ``always`` are published even if they are empty.
        """
        spark = self._spark
        recover(spark, self.folder)
        version = _history(spark, self.folder).commit(writer, since=0)
        entries = {
            name_fn(partition): partition
            for partition in {*list_names_descending(spark, version, "*=*"), *always}
        }
        unowned_paths = {f"{self.folder}/{name}" for name in entries} - set(
            self.paths()
        )
        if conflicts := sorted(path for path in unowned_paths if exists(spark, path)):
            raise DatasetError(
                f"{conflicts[0]} was not written by this job, and is in the way of its output."
            )
        for partition in entries.values():
            touch(spark, f"{version}/{partition}/{self._marker}")
        write_json(
            spark, f"{version}/{_RECORD}", {"marker": self._marker, "entries": entries}
        )
        _finalize_version(spark, self.folder, version)
