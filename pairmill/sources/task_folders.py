"""Directories that Python tasks read and write directly, bypassing Spark's job commit."""

from __future__ import annotations

from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from pairmill.sources.files import full_uri

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TaskFolder:
    """A shared directory accessed through an Arrow file system: a local mount, HDFS, S3, GCS or Azure."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TaskFolder | None:
        """Open the directory at the Spark ``path``, creating it if needed. Return None if Arrow cannot access it."""
        folder = cls(full_uri(spark, path))
        try:
            file_system, location = folder.locate()
            file_system.create_dir(location)
        except (pa.ArrowException, OSError):
            return None
        return folder

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is locally mounted, so files can be read while still open for writing."""
        return self.uri.startswith("file:")

    def locate(self, name: str = "") -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the path of this directory, or of ``name`` within it."""
        parts = urlsplit(self.uri)
        if self.is_mounted:
            file_system = fs.LocalFileSystem()
            path = unquote(parts.path)
        else:
            scheme = _ARROW_SCHEMES.get(parts.scheme, parts.scheme)
            file_system, path = fs.FileSystem.from_uri(
                parts._replace(scheme=scheme).geturl()
            )
        return file_system, f"{path}/{name}" if name else path

    def names(self, subdir: str = "") -> list[str]:
        """List the entry names in this directory or ``subdir``, non-recursively. A missing directory is empty."""
        file_system, path = self.locate(subdir)
        return sorted(
            info.base_name
            for info in file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory called ``name`` exists."""
        file_system, path = self.locate(name)
        return file_system.get_file_info(path).type != fs.FileType.NotFound

    def read(self, name: str) -> bytes:
        """Read a file's contents as bytes."""
        file_system, path = self.locate(name)
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def create(self, name: str) -> BinaryIO:
        """Open a new file for writing. On a local mount, the handle exposes ``fileno`` for fsync."""
        file_system, path = self.locate(name)
        if self.is_mounted:
            file_system.create_dir(path.rpartition("/")[0])
            return open(path, "wb")
        return file_system.open_output_stream(path, compression=None)
