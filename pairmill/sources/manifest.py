"""Track which files in a folder have been ingested, and detect later changes.

A manifest has one row per file: its relative path (``part``), ``size`` and modification time (``modified``).
A file is considered unchanged only if all three match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    substring_index,
    unix_millis,
    url_decode,
)

from pairmill.session import create_empty_df
from pairmill.sources.files import full_uri, verbatim

MANIFEST_SCHEMA = "part string, size long, modified long"


def part_columns(df: DataFrame, folder: str) -> list[Column]:
    """Return the manifest columns for each row's source file. ``df`` must be a file scan under ``folder``."""
    depth = urlsplit(full_uri(df.sparkSession, folder)).path.rstrip("/").count("/")
    metadata = df.metadataColumn("_metadata")
    relative_path = regexp_replace(
        metadata["file_path"], rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    return [
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("part"),
        metadata["file_size"].alias("size"),
        unix_millis(metadata["file_modification_time"]).alias("modified"),
    ]


def top_level_entry(part: Column | str) -> Column:
    """Return the first component of a part file's relative path."""
    return substring_index(part, "/", 1)


def listing(spark: SparkSession, folder: str, entries: Sequence[str]) -> DataFrame:
    """Build a manifest of the files currently in the given ``entries`` of ``folder``, without opening them."""
    if not entries:
        return create_empty_df(spark, MANIFEST_SCHEMA)
    paths = [verbatim(f"{folder}/{entry}") for entry in entries]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.select(*part_columns(files_df, folder))


@dataclass(frozen=True)
class ManifestDiff:
    """The part files added (``fresh``) and removed (``gone``) since a manifest was created.

    A replaced file appears in both lists.
    """

    fresh: list[str]
    gone: list[str]

    @classmethod
    def between(cls, previous_df: DataFrame, current_df: DataFrame) -> ManifestDiff:
        """Compare two manifests on the executors, collecting only the differences to the driver."""
        combined_df = current_df.withColumn("side", lit(1)).unionByName(
            previous_df.withColumn("side", lit(-1))
        )
        diff_df = (
            combined_df.groupBy(*previous_df.columns)
            .agg(F.sum("side").alias("side"))
            .where("side != 0")
        )
        differences = sorted(diff_df.select("part", "side").collect())
        return cls(
            *([part for part, side in differences if side == sign] for sign in (1, -1))
        )
