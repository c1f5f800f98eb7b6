"""File utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str, required_subpath: str = ""
) -> Iterator[str]:
    """List the names directly in ``folder`` that match a glob pattern, in descending order.

    A missing folder yields no names. If ``required_subpath`` is set, only subfolders containing it are listed.
    Names are fetched lazily from the JVM, so taking only the first of thousands of results is cheap.
    """
    suffix = required_subpath and f"/{required_subpath}"
    fs, glob_path = _resolve_hadoop_path(spark, f"{verbatim(folder)}/{pattern}{suffix}")
    matches = fs.globStatus(glob_path) or ()
    paths = (matches[i].getPath().toString() for i in reversed(range(len(matches))))
    return (path.removesuffix(suffix).rpartition("/")[2] for path in paths)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}.")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small JSON file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, in the format used by ``_metadata.file_path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString().replace(":///", ":/", 1)


def verbatim(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
