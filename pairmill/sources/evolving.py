"""A Parquet table that supports schema evolution across commits without rewriting existing files.

In addition to the declared columns, writers can supply extra columns (``further``). A commit that adds an extra
column or widens its type records the new schema in its metadata. Each commit is read with its write-time schema and
then aligned to the latest one: missing columns are filled with null, and values are never truncated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pairmill.errors import SettingsError
from pairmill.sources.commits import Commit, CommitFolder, ParquetTable

# Within each chain, a type can be widened losslessly to any later type.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), FloatType(), DoubleType()),
    (IntegerType(), DoubleType()),
    (DateType(), TimestampNTZType()),
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return the wider of two types, falling back to string if neither can be widened to the other."""
    non_null_types = [
        dtype for dtype in (left, right) if not isinstance(dtype, NullType)
    ] or [StringType()]
    if non_null_types[0].simpleString() == non_null_types[-1].simpleString():
        return non_null_types[0]
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(wider_type(left.elementType, right.elementType))
    common_chains = (
        chain for chain in _TYPE_WIDENING_CHAINS if left in chain and right in chain
    )
    return next(
        (max(left, right, key=chain.index) for chain in common_chains), StringType()
    )


def merge_schemas(*schemas: Iterable[StructField]) -> StructType:
    """Merge schemas, widening conflicting types. Field names match case-insensitively and keep their first casing."""
    merged: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        existing = merged.get(field.name.lower(), field)
        merged[field.name.lower()] = StructField(
            existing.name, wider_type(existing.dataType, field.dataType)
        )
    return StructType(list(merged.values())).toNullable()


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``rows`` to ``schema``, filling missing columns with null. Nested values cast to string become JSON."""
    source_fields = {field.name.lower(): field for field in rows.schema}

    def build_source_expr(target: StructField) -> str:
        source = source_fields.get(target.name.lower())
        if source is None:
            return "null"
        name = quoted(source.name)
        is_nested = isinstance(source.dataType, (ArrayType, MapType, StructType))
        return (
            f"to_json({name})"
            if is_nested and target.dataType == StringType()
            else name
        )

    def cast_column(field: StructField) -> Column:
        if isinstance(field.dataType, AtomicType):
            return expr(
                f"cast({build_source_expr(field)} as {field.dataType.simpleString()}) as {quoted(field.name)}"
            )
        return expr(build_source_expr(field)).cast(field.dataType).alias(field.name)

    schema_matches = rows.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    return rows if schema_matches else rows.select(*map(cast_column, schema))


def union_with_merged_schema(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames after aligning each one to their merged schema."""
    schema = merge_schemas(*(df.schema for df in dfs))
    return reduce(DataFrame.union, (align_to_schema(df, schema) for df in dfs))


class EvolvingTable:
    """A Parquet table in a commit folder, with a declared schema plus any extra columns added by writers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.folder = CommitFolder(spark, path)
        self.declared = StructType.fromDDL(schema_ddl)
        self._partition_by = partition_by

    def versions(self) -> list[tuple[StructType, list[Commit]]]:
        """Return each version of the extra-column schema, oldest first, with the current commits that use it."""
        versions = [(StructType(), [])]
        commits_with_metadata = self.folder.noted()
        for commit in self.folder.current():
            if commit in commits_with_metadata:
                versions.append((StructType.fromJson(self.folder.note(commit)), []))
            versions[-1][1].append(commit)
        return versions

    def read(self, include: Sequence[Commit] | None = None) -> DataFrame:
        """Read all commits, or only those in ``include``, with their merged schema. Uses one scan per version."""
        spark, path, versions = self.folder.spark, self.folder.path, self.versions()
        if include is not None:
            versions = [
                (schema, [commit for commit in commits if commit in include])
                for schema, commits in versions
            ]
        scans = (
            ParquetTable(spark, path, self._with_declared(extra_schema).toDDL())
            .read(commits)
            .drop("commit")
            for extra_schema, commits in [version for version in versions if version[1]]
            or versions
        )
        return union_with_merged_schema(list(scans))

    def append(
        self,
        rows: DataFrame,
        further: Sequence[str] = (),
        label: str = "",
        **attachments: DataFrame,
    ) -> int:
        """Append ``rows`` with the declared columns and the extra columns in ``further``, and return the row count.

        The write is skipped if ``label`` is already committed. Existing extra columns are null in the new rows unless
        they are listed in ``further``.
        """
        if label and self.folder.find(label):
            return 0
        return self._write(
            rows, further, self.versions()[-1][0], label=label, **attachments
        )

    def replace(
        self, rows: DataFrame, further: Sequence[str] = (), **attachments: DataFrame
    ) -> int:
        """Replace all commits with ``rows``, reset the extra columns to ``further``, and return the row count."""
        return self._write(rows, further, StructType(), since=0, **attachments)

    def _with_declared(self, further: StructType) -> StructType:
        return StructType([*self.declared, *further])

    def _write(
        self,
        rows: DataFrame,
        names: Sequence[str],
        previous_schema: StructType,
        **options: object,
    ) -> int:
        if conflicts := [
            name for name in names if name.lower() in (*self.declared.names, "commit")
        ]:
            raise SettingsError(
                f"{conflicts[0]!r} cannot be a further column, as the table has its own of that name."
            )
        extra_schema = merge_schemas(
            previous_schema, (rows.schema[name] for name in names)
        )
        input_df = rows.selectExpr(
            *(
                quoted(name)
                for name in rows.columns
                if name in (*self.declared.names, *names)
            )
        )
        metadata = None if extra_schema == previous_schema else extra_schema.jsonValue()
        aligned_df = align_to_schema(input_df, self._with_declared(extra_schema))
        return self.folder.commit_rows(
            aligned_df, self._partition_by, note=metadata, **options
        )
