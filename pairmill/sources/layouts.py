"""Read Parquet files with arbitrary schemas in as few scans as their column types allow.

Column names are case-sensitive here (``Output`` and ``output`` are distinct), but not in Spark by default. Columns
are therefore named by position, and a :class:`Layout` maps them back to their original names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from pairmill.session import new_scratch_path
from pairmill.sources.evolving import quoted
from pairmill.sources.files import verbatim
from pairmill.sources.manifest import listing, part_columns

# Row lineage: the source file's manifest columns, the row index within that file, and the file's ingestion order.
ORIGIN_SCHEMA = "part string, size long, modified long, row long, arrival long"
ORIGIN_COLUMNS = ("part", "size", "modified", "row", "arrival")


def disambiguate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append underscores to names that are empty or collide case-insensitively with earlier or ``reserved`` names."""
    unique_names = []
    seen = {name.lower() for name in reserved}
    for name in names:
        while not name or name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


@dataclass(frozen=True)
class Layout:
    """Rows with positional columns ``c0``, ``c1``, ... for the fields of ``schema``, followed by the origin columns."""

    schema: StructType
    rows: DataFrame

    @classmethod
    def of(cls, schema: StructType, df: DataFrame) -> Layout:
        """Build a layout from ``df``, matching its columns by position to ``schema`` and then the origin columns."""
        return cls(
            schema, df.toDF(*(f"c{i}" for i in range(len(schema))), *ORIGIN_COLUMNS)
        )

    @classmethod
    def read(cls, spark: SparkSession, schema: StructType, path: str) -> Layout:
        """Read a layout from Parquet files containing the output of :meth:`named_rows`."""
        fields = [*schema, *StructType.fromDDL(ORIGIN_SCHEMA)]
        stored_schema = StructType()
        for name, field in zip(
            disambiguate_names(field.name for field in fields), fields
        ):
            stored_schema.add(name, field.dataType)
        return cls.of(schema, spark.read.schema(stored_schema).parquet(path))

    def named_rows(self) -> DataFrame:
        """Return the rows with their original column names, disambiguating any that would collide in Spark."""
        return self.rows.toDF(
            *disambiguate_names([*self.schema.names, *ORIGIN_COLUMNS])
        )

    def cell(self, name: str | None) -> Column:
        """Return the named column, or a null literal if it does not exist."""
        return (
            col(f"c{self.schema.names.index(name)}")
            if name in self.schema.names
            else lit(None)
        )

    def text(self, name: str | None) -> Column:
        """Return the named column cast to string."""
        return self.cell(name).cast(StringType())

    def agrees_with(self, other: Layout) -> bool:
        """Return whether the layouts are compatible, meaning all common columns have the same type."""
        common_columns = set(self.schema.names) & set(other.schema.names)
        return all(
            self.schema[name].dataType == other.schema[name].dataType
            for name in common_columns
        )

    def union(self, other: Layout) -> Layout:
        """Union two compatible layouts by column name, filling missing columns with null."""
        schema = StructType(
            [
                *self.schema,
                *(
                    field
                    for field in other.schema
                    if field.name not in self.schema.names
                ),
            ]
        )
        left_df, right_df = (
            layout.rows.select(
                *(layout.cell(field.name).cast(field.dataType) for field in schema),
                *ORIGIN_COLUMNS,
            )
            for layout in (self, other)
        )
        return Layout(schema, Layout.of(schema, left_df).rows.union(right_df))


def merge_compatible_layouts(layouts: Iterable[Layout]) -> list[Layout]:
    """Union each layout into the first compatible one, preserving all rows."""
    merged: list[Layout] = []
    for layout in layouts:
        match_index = next(
            (i for i, candidate in enumerate(merged) if candidate.agrees_with(layout)),
            None,
        )
        if match_index is None:
            merged.append(layout)
        else:
            merged[match_index] = merged[match_index].union(layout)
    return merged


class ParquetFolder:
    """Reads Parquet files and folders of part files by their paths relative to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    @cached_property
    def _exact(self) -> SparkSession:
        session = self._spark.newSession()
        session.conf.set("spark.sql.caseSensitive", "true")
        return session

    def _load(
        self,
        session: SparkSession,
        paths: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        full_paths = [verbatim(f"{self._folder}/{path}") for path in paths]
        return session.read.load(
            full_paths, "parquet", schema, mergeSchema=True, recursiveFileLookup=True
        )

    def schemas(
        self, paths: Sequence[str]
    ) -> Iterator[tuple[Sequence[str], StructType]]:
        """Yield groups of consecutive paths with their merged schema. Spark reads the Parquet footers in parallel.

        On a type conflict, the group is recursively split in half, down to individual part files if necessary.
        Folders with no part files contribute no schema.
        """
        try:
            schema_groups = (
                [(paths, self._load(self._exact, paths).schema)] if paths else []
            )
        except (PySparkException, Py4JJavaError) as error:
            if "UNABLE_TO_INFER_SCHEMA" in str(error):
                return
            if len(paths) == 1:
                paths = sorted(
                    row.part
                    for row in listing(self._spark, self._folder, paths).collect()
                )
            if len(paths) <= 1 or "CANNOT_MERGE" not in str(error):
                raise
            schema_groups = [
                *self.schemas(paths[: len(paths) // 2]),
                *self.schemas(paths[len(paths) // 2 :]),
            ]
        yield from schema_groups

    def scan(self, paths: Sequence[str], schema: StructType, arrival: int) -> Layout:
        """Read the part files currently at ``paths`` into a layout. Files added later are not included."""
        has_case_conflict = len({name.lower() for name in schema.names}) < len(schema)
        df = self._load(
            self._exact if has_case_conflict else self._spark, paths, schema
        )
        order_cols = df.metadataColumn("_metadata")["row_index"], lit(arrival).cast(
            "long"
        )
        layout = Layout.of(
            schema,
            df.select(
                *map(quoted, schema.names), *part_columns(df, self._folder), *order_cols
            ),
        )
        if not has_case_conflict:
            return layout
        # Only the case-sensitive session can resolve these columns, so stage them in Parquet for the main session.
        staging_path = new_scratch_path(self._spark, "cells")
        layout.named_rows().write.parquet(staging_path)
        return Layout.read(self._spark, schema, verbatim(staging_path))
