"""Parquet store of curated pairs. Generation runs append to it and resume from it."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count_distinct,
    length,
    lit,
    percentile_approx,
    size,
    struct,
    zeroifnull,
)

from pairmill.functions.text import fingerprint, null_to_empty
from pairmill.operators.skew import lookup_join
from pairmill.session import checkpoint_with_count, materialize_to_parquet
from pairmill.settings import DEFAULTS
from pairmill.sources.commits import Commit, ParquetTable
from pairmill.sources.evolving import EvolvingTable, quoted, union_with_merged_schema
from pairmill.sources.files import exists
from pairmill.sources.key_index import KeyIndex
from pairmill.sources.layouts import disambiguate_names
from pairmill.sources.manifest import top_level_entry
from pairmill.sources.plain_stores import ORDER_COLUMN, PlainStores, origin

PAIR_COLUMNS = ("instruction", "output", "source_seed", "teacher_model")
OUTPUT_KEY = ["output_file", "fingerprint"]
PAIRS_PER_CORE = 100_000
_SCHEMA = """
    instruction string, output string, source_seed string, teacher_model string,
    append_no long, run_id string, experiment_id long, batch_id long, pair_id long, line_id long, sample_no int,
    output_file string"""
_OWN_COLUMNS = (
    *(column.split()[0] for column in _SCHEMA.split(",")),
    "origin",
    "position",
    "commit",
)
_BATCH_KEY = ("experiment_id", "batch_id")
_LOG_SCHEMA = "append_no long, run_id string, experiment_id long, batch_id long, tally map<string, long>"


def get_extra_columns(pairs: DataFrame) -> list[str]:
    """Return the names of user-supplied columns, such as ``system``, excluding the store's reserved columns."""
    return [name for name in pairs.columns if name not in _OWN_COLUMNS]


def _output_file(pairs: DataFrame) -> Column:
    return (
        col("output_file")
        if "output_file" in pairs.columns
        else lit(DEFAULTS.output_file)
    )


def _output_keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(null_to_empty("output_file"), fingerprint("output")).toDF(
        *OUTPUT_KEY
    )


def _convert_to_pairs(
    rows: DataFrame,
    cells: Mapping[str, Column],
    roles: Mapping[str, str],
    **metadata: Column,
) -> DataFrame:
    """Convert rows to the pair schema. ``roles`` maps store columns to ``cells`` keys; the rest are extra columns."""
    mapped = {column: cells.get(name, lit(None)) for column, name in roles.items()}
    exprs = {column: mapped[column].cast("string") for column in PAIR_COLUMNS}
    exprs |= {
        "append_no": lit(0).cast("long"),
        "pair_id": mapped["pair_id"].cast("string").try_cast("long"),
        **metadata,
    }
    extra_names = [name for name in cells if name not in roles.values()]
    exprs |= zip(
        disambiguate_names(extra_names, _OWN_COLUMNS), map(cells.get, extra_names)
    )
    return rows.select(*(expr.alias(name) for name, expr in exprs.items()))


def _split_by_batch_range(pairs: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the pairs into at most ``num_splits`` DataFrames of similar size, by ascending ``batch_id`` range."""
    if num_splits == 1:
        return [pairs]
    batch_id, (range_col,) = zeroifnull(
        col("batch_id").cast("double")
    ), disambiguate_names(["range"], pairs.columns)
    bounds = sorted(
        set(
            pairs.agg(
                percentile_approx(
                    batch_id, [i / num_splits for i in range(1, num_splits + 1)]
                )
            ).first()[0]
        )
    )
    partitioned = pairs.withColumn(
        range_col, size(F.filter(lit(bounds), lambda bound: bound < batch_id))
    )
    partitioned = materialize_to_parquet(
        partitioned.hint("rebalance", range_col), "batches", partition_by=[range_col]
    )
    return [partitioned.where(col(range_col) == i) for i in range(len(bounds))]


class PairStore:
    """A Parquet table under ``path``, partitioned by ``output_file``. A missing store reads as empty.

    Each row holds a pair and its lineage: ``run_id``, ``experiment_id``, ``batch_id``, its ``pair_id``
    within that batch, and the ``line_id`` and ``sample_no`` of its seed.
    Appends are atomic, so the store never contains a partial batch.

    The store can include external pairs, which sort before appended ones. They come from the ``earlier`` table,
    ordered by a unique ``stored_id``, and from adjacent ``plain`` stores, whose names become their ``output_file``.
    ``roles`` maps pair columns to their names in the plain stores, where those differ. Appends modify neither
    source. The first rewrite copies the retained rows of ``earlier`` into the store; plain stores are read in
    place, including part files that other tools add later.

    Extra columns, external or appended, are preserved by cleaning and compaction; see
    :mod:`pairmill.sources.evolving`. A name that collides with a reserved column gets a trailing underscore.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        earlier: DataFrame | None = None,
        plain: PlainStores | None = None,
        roles: Mapping[str, str] | None = None,
    ) -> None:
        self._table = EvolvingTable(spark, path, _SCHEMA, partition_by=["output_file"])
        self.folder = self._table.folder
        self._earlier = earlier
        self._plain = plain
        self._roles = roles or {}
        key_schema = "output_file string, fingerprint binary"
        self.output_index = KeyIndex(
            self.folder, "_outputs", key_schema, OUTPUT_KEY, self._outputs_in
        )

    @classmethod
    def continuing(cls, spark: SparkSession, path: str, output_file: str) -> PairStore:
        """Open the store at ``path``, including the plain Parquet file ``output_file`` if it exists there."""
        file_exists = (
            output_file
            and "/" not in output_file
            and exists(spark, f"{path.rstrip('/')}/{output_file}")
        )
        return cls(
            spark,
            path,
            plain=PlainStores(spark, path, [output_file]) if file_exists else None,
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> PairStore:
        """Open the store at ``path``, including every ``*.parquet`` there that has all the pair columns."""
        names = PlainStores(spark, path).names
        stores = [
            name
            for name in names
            if set(PAIR_COLUMNS) <= set(PlainStores(spark, path, [name]).column_names)
        ]
        return cls(
            spark, path, plain=PlainStores(spark, path, stores) if stores else None
        )

    def pairs(self) -> DataFrame:
        """Return all stored pairs. ``position`` uniquely identifies a row and sorts in append order."""
        return self._placed([*self._held(), *self._followed()])

    def pairs_since(self, seen_commits: Sequence[Commit]) -> DataFrame:
        """Return potentially new pairs: those from commits not in ``seen_commits``, plus all plain store pairs."""
        new_commits = [
            commit for commit in self.folder.current() if commit not in seen_commits
        ]
        return self._placed([self.committed(new_commits), *self._followed()])

    def committed(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the pairs in the store's own files, optionally limited to ``commits``."""
        # An empty partition value is read back from the directory name as null.
        return self._table.read(commits).withColumn(
            "output_file", null_to_empty("output_file")
        )

    def appended(self) -> DataFrame:
        """Return the pairs appended to the store, excluding those from external sources."""
        return self.pairs().where("append_no > 0")

    def known_outputs(self, outputs: DataFrame) -> DataFrame:
        """Return the keys in ``outputs (output_file, fingerprint)`` that are already stored, possibly with duplicates.

        Committed outputs are hashed once, into ``output_index``. External pairs can change without a commit, so
        they are scanned on every call.
        """
        external_keys = [
            _output_keys(pairs).distinct()
            for pairs in (*self._not_yet_copied(), *self._followed())
        ]
        return self.output_index.matching(outputs, external_keys)

    def batch_log(self) -> DataFrame:
        """Return the batches saved with a ``tally``, even empty ones. A rewrite adds the rest with a null tally."""
        return self.folder.attachment("batches", _LOG_SCHEMA)

    def batches_of(self, run_id: str) -> DataFrame:
        """Return ``experiment_id`` and ``batch_id`` for every batch the run saved, even if cleaning emptied it."""
        return (
            self._all_batches()
            .where(col("run_id") == run_id)
            .select(*_BATCH_KEY)
            .distinct()
        )

    def summary(self) -> DataFrame:
        """Count external rows, appended rows, appended batches and output characters per output file."""
        return (
            self.pairs()
            .groupBy("output_file")
            .agg(
                F.expr("count_if(append_no = 0) as earlier_rows"),
                F.expr("count_if(append_no > 0) as appended_rows"),
                count_distinct("run_id", "batch_id").alias("appended_batches"),
                F.sum(length("output")).alias("output_chars"),
            )
        )

    def append(
        self,
        pairs: DataFrame,
        run_id: str,
        label: str = "",
        batch_counts: DataFrame | None = None,
        further: Sequence[str] = (),
    ) -> int:
        """Append pairs in one commit and return the row count. Writes nothing if ``label`` is already committed.

        ``batch_counts (experiment_id, batch_id, tally)`` is written to the batch log in the same commit.
        Extra columns are kept only if they are listed in ``further``.
        """
        metadata = {
            "run_id": lit(run_id),
            "append_no": lit(self.folder.next_number()).cast("long"),
        }
        lineage = {
            "source_seed": null_to_empty("source_seed"),
            "teacher_model": null_to_empty("teacher_model"),
            **metadata,
        }
        extra_columns = dict(
            zip(
                disambiguate_names(further, _OWN_COLUMNS),
                (col(quoted(name)) for name in further),
            )
        )
        attachments = (
            {}
            if batch_counts is None
            else {"batches": batch_counts.withColumns(metadata)}
        )
        rows = pairs.withColumns(
            {**lineage, **extra_columns, "output_file": _output_file(pairs)}
        )
        return self._table.append(rows, list(extra_columns), label, **attachments)

    def append_batches(
        self,
        pairs: DataFrame,
        run_id: str,
        commits: int = 1,
        further: Sequence[str] = (),
        pairs_per_core: int = PAIRS_PER_CORE,
    ) -> int:
        """Append batches idempotently, skipping those already stored for ``run_id``.

        Batches are keyed by ``experiment_id`` and ``batch_id`` and must be complete. They are written in ascending
        id order, split into ``commits`` commits, or more if needed to limit each to about ``pairs_per_core`` rows
        per core. A crash loses only the commit in progress, regardless of input size. Each commit scans only its
        own rows.
        """
        batch_key = struct(*_BATCH_KEY).alias("batch")
        stored_batches = self.batches_of(run_id).select(batch_key)
        new_pairs = lookup_join(
            pairs.select("*", batch_key),
            stored_batches,
            ["batch"],
            "left_anti",
            spread_by=["pair_id"],
        )
        new_pairs, row_count = checkpoint_with_count(new_pairs)
        if not row_count:
            return 0
        num_splits = max(
            commits,
            math.ceil(
                row_count
                / pairs_per_core
                / pairs.sparkSession.sparkContext.defaultParallelism
            ),
        )
        return sum(
            self.append(split, run_id, further=further)
            for split in _split_by_batch_range(new_pairs, num_splits)
        )

    def keep_only(self, positions: DataFrame) -> None:
        """Rewrite the store, keeping only the rows with the given ``position`` values.

        The store's own files and the plain stores are updated in two separate atomic steps. Readers see the
        previous contents of each until its step completes.
        """
        if self._holds_any():
            self._rewrite(
                self._placed(self._held()).join(
                    positions.select("position"), "position", "left_semi"
                )
            )
        if self._plain:
            self._plain.keep_only(
                positions.select("position.origin").where("origin is not null")
            )

    def compact(self) -> None:
        """Compact each partition into a few evenly sized files. Readers see the old files until this completes."""
        if self._holds_any():
            self._rewrite(
                union_with_merged_schema(self._held()).hint("rebalance", "output_file")
            )
        if self._plain:
            self._plain.compact()

    def _holds_any(self) -> bool:
        return self._earlier is not None or bool(self.folder.current())

    def _held(self) -> list[DataFrame]:
        """Return the pairs that a rewrite saves to the store's own files."""
        return [self.committed(), *self._not_yet_copied()]

    def _not_yet_copied(self) -> list[DataFrame]:
        """Return the pairs from the ``earlier`` table, or an empty list after the first rewrite."""
        earlier = self._earlier
        if earlier is None or any(commit.replaces for commit in self.folder.current()):
            return []
        cells = {
            name: col(quoted(name)) for name in earlier.columns if name != "output_file"
        }
        roles = {column: column for column in PAIR_COLUMNS} | {"pair_id": ORDER_COLUMN}
        return [
            _convert_to_pairs(earlier, cells, roles, output_file=_output_file(earlier))
        ]

    def _followed(self) -> list[DataFrame]:
        """Return the pairs from the plain stores."""
        if not self._plain:
            return []
        roles = {column: column for column in PAIR_COLUMNS} | {
            "pair_id": self._plain.key,
            **self._roles,
        }
        metadata = {"output_file": top_level_entry("part"), "origin": origin()}
        return [
            _convert_to_pairs(
                layout.rows,
                {name: layout.cell(name) for name in layout.schema.names},
                roles,
                **metadata,
            )
            for layout in self._plain.layouts()
        ]

    @staticmethod
    def _placed(dfs: Sequence[DataFrame]) -> DataFrame:
        pairs = union_with_merged_schema(dfs)
        origin_expr = (
            "origin"
            if "origin" in pairs.columns
            else "cast(null as struct<arrival long, part string, row long>)"
        )
        position_expr = f"struct(append_no, batch_id, experiment_id, pair_id, {origin_expr} as origin, output_file)"
        return pairs.withColumn("position", F.expr(position_expr)).drop("origin")

    def _outputs_in(self, commits: Sequence[Commit]) -> DataFrame:
        outputs_table = ParquetTable(
            self.folder.spark, self.folder.path, "output string, output_file string"
        )
        return _output_keys(outputs_table.read(commits))

    def _all_batches(self) -> DataFrame:
        batches_from_pairs = (
            self.committed()
            .where("append_no > 0")
            .select("append_no", "run_id", *_BATCH_KEY)
        )
        return self.batch_log().unionByName(
            batches_from_pairs, allowMissingColumns=True
        )

    def _rewrite(self, pairs: DataFrame) -> None:
        """Replace all existing commits with a single one, carrying their batch history forward."""
        batches = self._all_batches().groupBy("run_id", *_BATCH_KEY)
        batches = batches.agg(
            F.min("append_no").alias("append_no"),
            any_value("tally", True).alias("tally"),
        )
        self._table.replace(pairs, get_extra_columns(pairs), batches=batches)
