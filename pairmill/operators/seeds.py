"""Parse seed prompts from text files, order them, and find those still pending generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, when, zeroifnull

from pairmill.errors import NoSeedsError
from pairmill.functions.text import strip
from pairmill.operators.barrier import with_pushdown_barrier
from pairmill.operators.numbering import with_row_number
from pairmill.operators.skew import lookup_join
from pairmill.reporting import warn_per_row
from pairmill.session import get_task_count
from pairmill.settings import DEFAULTS

# The block size for row numbering scales with the cluster to avoid having too few or too many blocks.
_BLOCK_LINES_PER_TASK = 256


def parse_seeds(lines: DataFrame) -> DataFrame:
    """Return each stripped line as ``seed``, skipping blank lines and ``#`` comments. Duplicates are kept.

    ``listing`` is the file sort key: the path, until :func:`join_experiment_seeds` replaces it with a list index.
    """
    return (
        with_pushdown_barrier(lines, seed=strip("line_text"))
        .where("seed != '' and not startswith(seed, '#')")
        .selectExpr("line_id", "file_path", "line_no", "seed", "file_path as listing")
    )


def require_seeds(seeds: DataFrame) -> DataFrame:
    """Return ``seeds`` unchanged, or raise :class:`NoSeedsError` if it is empty."""
    if seeds.isEmpty():
        raise NoSeedsError("The seed files hold no prompt.")
    return seeds


def with_seed_sequence(seeds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``seq``, a 1-based row number within each ``by`` group, ordered by file and then by line."""
    blocks = [
        col("listing"),
        expr(
            f"line_no div {_BLOCK_LINES_PER_TASK * get_task_count(seeds.sparkSession)}"
        ),
    ]
    return with_row_number(
        seeds, "seq", by=by, blocks=blocks, order=["line_no", "line_id"]
    )


def _explode_seed_files(experiments: DataFrame) -> DataFrame:
    return experiments.selectExpr(
        "*", "posexplode(seed_files) as (listing, file_path)"
    ).drop("seed_files")


def join_experiment_seeds(
    seeds: DataFrame, experiments: DataFrame, spread_by: str = "line_id"
) -> DataFrame:
    """Join seeds to experiments on file path, returning one row per seed and matching ``seed_files`` entry."""
    return lookup_join(
        seeds.drop("listing"),
        _explode_seed_files(experiments),
        ["file_path"],
        spread_by=[spread_by],
    )


def count_experiment_seeds(seeds: DataFrame, experiments: DataFrame) -> DataFrame:
    """Like :func:`join_experiment_seeds`, but aggregate duplicate seeds within a file into a ``lines`` count."""
    return join_experiment_seeds(
        seeds.groupBy("file_path", "seed").agg(count("*").alias("lines")),
        experiments,
        spread_by="seed",
    )


def warn_about_missing_files(lines: DataFrame, experiments: DataFrame) -> None:
    """Warn about each ``seed_files`` entry whose file is missing or empty."""
    referenced_files = _explode_seed_files(experiments).select(
        "experiment_id", "file_path"
    )
    missing_files = referenced_files.join(
        lines.select("file_path").distinct(), "file_path", "left_anti"
    )
    warn_per_row(
        missing_files,
        "Experiment {experiment_id}: seed file {file_path} is missing or empty and is skipped.",
    )


def done_seeds(stored_pairs: DataFrame) -> DataFrame:
    """Return each completed ``seed`` per ``output_file``. A seed is complete once it has at least one stored pair."""
    return (
        stored_pairs.selectExpr("output_file", "source_seed as seed")
        .where("seed is not null")
        .distinct()
    )


def pending(seeds: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Drop the rows where ``resume`` is true and the seed is already stored in the row's ``output_file``."""
    keyed = seeds.withColumn("_resumed_file", when(col("resume"), col("output_file")))
    completed = done_seeds(stored_pairs).withColumnRenamed(
        "output_file", "_resumed_file"
    )
    remaining = lookup_join(
        keyed, completed, ["_resumed_file", "seed"], "left_anti", spread_by=["line_id"]
    )
    return remaining.select(*seeds.columns)


def repeats(
    seeds: DataFrame, samples_per_seed: int = DEFAULTS.samples_per_seed
) -> DataFrame:
    """Report duplicate seeds with their first occurrence and the number of extra requests they cause."""
    return (
        seeds.groupBy("seed", "file_path")
        .agg(count("*").alias("lines"), F.min("line_no").alias("line_no"))
        .groupBy("seed")
        .agg(
            F.sum("lines").alias("occurrences"),
            count("*").alias("file_count"),
            F.min("file_path").alias("first_file"),
            min_by("line_no", "file_path").alias("first_line_no"),
        )
        .where("occurrences > 1")
        .withColumn("extra_requests", (col("occurrences") - 1) * samples_per_seed)
    )


def count_stored_pairs_by_seed(stored_pairs: DataFrame) -> DataFrame:
    """Count the stored ``pairs`` and distinct ``teachers`` for each completed seed in each output file."""
    return (
        stored_pairs.where("source_seed is not null")
        .groupBy("output_file", "source_seed")
        .agg(
            count("*").alias("pairs"),
            expr("count(distinct nullif(teacher_model, '')) as teachers"),
        )
    )


def coverage(
    seeds: DataFrame, stored_pairs: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compare each experiment's expected sample count per seed with the rows stored in its output file.

    ``partial`` marks seeds that a resumed run skips even though they have fewer samples than expected.
    """
    expected = count_experiment_seeds(
        seeds, experiments.select("experiment_id", "seed_files", "samples_per_seed")
    )
    actual = (
        stored_pairs.where("source_seed != ''")
        .groupBy("output_file", col("source_seed").alias("seed"))
        .count()
    )
    actual = lookup_join(
        actual,
        experiments.select("experiment_id", "output_file"),
        ["output_file"],
        spread_by=["seed"],
    )
    status = (
        when(col("wanted").isNull(), "unlisted")
        .when(col("stored_rows") == 0, "missing")
        .when(col("stored_rows") < col("wanted"), "partial")
        .otherwise("complete")
    )
    return (
        expected.selectExpr(
            "experiment_id",
            "seed",
            "lines * samples_per_seed as wanted",
            "0L as stored_rows",
        )
        .unionByName(
            actual.selectExpr(
                "experiment_id", "seed", "null as wanted", "count as stored_rows"
            )
        )
        .groupBy("experiment_id", "seed")
        .agg(F.sum("wanted").alias("wanted"), F.sum("stored_rows").alias("stored_rows"))
        .select(
            "experiment_id",
            "seed",
            zeroifnull("wanted").alias("wanted"),
            "stored_rows",
            status.alias("coverage"),
        )
    )
