"""Few-shot examples: parse JSONL lines, validate files, and sample examples for each experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    json_object_keys,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from pairmill.errors import ExamplesError
from pairmill.functions import strict_json
from pairmill.functions.chat import preamble
from pairmill.functions.draws import draw
from pairmill.functions.text import has_words, strip
from pairmill.operators.barrier import with_pushdown_barrier
from pairmill.operators.numbering import top_n_per_group
from pairmill.operators.skew import lookup_join
from pairmill.session import checkpoint, create_local_df
from pairmill.settings import RANDOM_SEED

VALID = "valid"
_REQUIRED_KEYS = ("instruction", "output")
_EXAMPLES_TYPE = "array<struct<instruction: string, output: string>>"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``verdict`` (null if blank) and, if valid, an ``instruction`` and ``output``.

    A valid line is a single standard JSON object in which both keys hold non-blank strings.
    Error verdicts, in order of precedence: ``bad_json``, ``missing_key``, ``bad_instruction``, ``bad_output``.
    """
    stripped = lines.withColumn("text", strip("line_text"))
    parsed = with_pushdown_barrier(
        stripped.withColumn("document", strict_json.parse("text")),
        well_formed=isnotnull("document"),
        **{
            key: strict_json.string_value(strict_json.get_field("document", key))
            for key in _REQUIRED_KEYS
        },
    )
    has_text = {key: has_words(key).eqNullSafe(True) for key in _REQUIRED_KEYS}
    num_keys_found = size(
        array_intersect(json_object_keys("text"), lit(list(_REQUIRED_KEYS)))
    )
    is_valid = col("well_formed") & has_text["instruction"] & has_text["output"]
    verdict = (
        when(is_valid, VALID)
        .when(col("text") == "", None)
        .when(~col("well_formed"), "bad_json")
        .when(~num_keys_found.eqNullSafe(len(_REQUIRED_KEYS)), "missing_key")
        .when(~has_text["instruction"], "bad_instruction")
        .otherwise("bad_output")
    )
    text_cols = (when(is_valid, col(key)).alias(key) for key in _REQUIRED_KEYS)
    return parsed.select(
        "line_id", "file_path", "line_no", verdict.alias("verdict"), *text_cols
    )


def filter_valid_examples(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines with their instruction and output."""
    return parsed.where(col("verdict") == VALID).drop("verdict")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the non-blank lines that failed validation, with their error verdicts."""
    return parsed.where(col("verdict") != VALID).drop(*_REQUIRED_KEYS)


def validate_example_files(parsed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the ``status`` of every file that has lines or is referenced by an experiment's ``examples_file``.

    The status is ``missing``, ``invalid`` (at least one invalid line), ``empty`` or ``ok``.
    """
    referenced_files = experiments.selectExpr("examples_file as file_path").where(
        "file_path != ''"
    )
    error_line_no = when(col("verdict") != VALID, col("line_no"))
    num_valid = count_if(col("verdict") == VALID)
    num_errors = count(error_line_no)
    status = (
        when(count("line_no") == 0, "missing")
        .when(num_errors > 0, "invalid")
        .when(num_valid == 0, "empty")
    )
    return (
        parsed.select("file_path", "line_no", "verdict")
        .unionByName(referenced_files, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            status.otherwise("ok").alias("status"),
            num_valid.alias("examples"),
            num_errors.alias("faults"),
            F.min(error_line_no).alias("first_fault_line"),
            min_by("verdict", error_line_no).alias("first_fault"),
        )
    )


def load_validated_examples(lines: DataFrame, path: str) -> DataFrame:
    """Return one file's examples, or raise :class:`ExamplesError` with the path and first invalid line, if any."""
    parsed = checkpoint(parse_lines(lines.where(col("file_path") == path)))
    report = validate_example_files(
        parsed, create_local_df(lines.sparkSession, [(path,)], "examples_file string")
    ).first()
    if report.status == "invalid":
        raise ExamplesError(
            f"Examples file {path} is invalid: {report.first_fault} on line {report.first_fault_line}."
        )
    if report.status != "ok":
        raise ExamplesError(f"Examples file {path} is {report.status}.")
    return filter_valid_examples(parsed)


def sample_examples(
    examples: DataFrame,
    experiments: DataFrame,
    limit: int,
    random_seed: int = RANDOM_SEED,
) -> DataFrame:
    """Sample ``max_examples`` rows from each experiment's ``examples_file``, numbered by ``example_no``.

    A file with at most that many examples is returned in full, in line order. ``limit`` is the largest
    ``max_examples``: each experiment's candidates are pruned to that many before the shuffle.
    """
    configs = experiments.selectExpr(
        "experiment_id", "examples_file as file_path", "max_examples"
    )
    candidates = lookup_join(examples, configs, ["file_path"], spread_by=["line_id"])
    candidates = candidates.withColumn(
        "lot", draw("examples", random_seed, "experiment_id", "line_id")
    )
    example_counts = examples.groupBy("file_path").agg(count("*").alias("available"))
    sort_key = expr("if(available <= max_examples, line_no, draw_no)")
    example_no = row_number().over(
        Window.partitionBy("experiment_id").orderBy(sort_key, "line_id")
    )
    return (
        top_n_per_group(
            candidates, limit, "draw_no", by=["experiment_id"], order=["lot", "line_id"]
        )
        .where("draw_no <= max_examples")
        .join(example_counts, "file_path")
        .select(
            "experiment_id",
            example_no.alias("example_no"),
            "available",
            "line_id",
            *_REQUIRED_KEYS,
        )
    )


def preambles(experiments: DataFrame, sampled_examples: DataFrame | None) -> DataFrame:
    """Return one row per experiment with its ordered ``examples`` and its conversation ``preamble``."""
    if sampled_examples is None:
        with_examples = experiments.withColumn(
            "examples", lit(None).cast(_EXAMPLES_TYPE)
        )
    else:
        sorted_examples = sort_array(
            collect_list(struct("example_no", *_REQUIRED_KEYS))
        )
        grouped_examples = sampled_examples.groupBy("experiment_id").agg(
            sorted_examples.alias("examples")
        )
        with_examples = experiments.join(grouped_examples, "experiment_id", "left")
    return with_examples.select(
        "experiment_id",
        "examples",
        preamble("system_prompt", "examples").alias("preamble"),
    )
