"""Schemas and readers for the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.session import estimate_size_bytes
from pairmill.sources.files import verbatim

EMBEDDING_DIMENSIONS = 64

LINES_SCHEMA = "line_id long, file_path string, line_no long, line_text string"
SCHEMAS = {
    "experiments": """
        experiment_id long, experiment_name string, backend string, teacher_model string, system_prompt string,
        examples_file string, max_examples int, seed_files array<string>, samples_per_seed int, augment boolean,
        output_file string, batch_size int, resume boolean, min_output_tokens int, max_output_tokens int,
        min_instruction_tokens int, max_instruction_tokens int, filter_refusals boolean, dedup_strategy string,
        semantic_threshold double, student_model string, iters int, student_batch_size int, num_layers int,
        learning_rate double, valid_split double""",
    "seed_lines": LINES_SCHEMA,
    "example_lines": LINES_SCHEMA,
    "raw_pairs": """
        pair_id long, experiment_id long, batch_id long, instruction string, output string, source_seed string,
        teacher_model string, generated_at timestamp_ntz""",
    "output_vectors": "pair_id long, embedding array<float>",
    "teacher_calls": """
        request_id long, attempt int, batch_id long, experiment_id long, instruction string, source_seed string,
        called_at timestamp_ntz, http_status int, response_body string""",
    "teacher_batches": """
        batch_id long, experiment_id long, teacher_model string, finished_at timestamp_ntz,
        requests array<struct<instruction: string, source_seed: string>>, outputs array<string>, error_text string""",
    "stored_pairs": """
        stored_id long, output_file string, instruction string, output string, source_seed string,
        teacher_model string""",
    "dataset_files": "file_id long, data_dir string, file_name string, column_names array<string>",
    "dataset_rows": "row_id long, file_id long, cells array<string>",
    "train_runs": """
        run_id long, experiment_id long, data_dir string, started_at timestamp_ntz, student_model string,
        adapter_path string, iters int, student_batch_size int, num_layers int, learning_rate double,
        valid_split double""",
    "train_reports": """
        report_id long, run_id long, kind string, reported_at timestamp_ntz, iteration int, train_loss double,
        val_loss double, learning_rate double, tokens_per_second double, iterations_per_second double,
        trained_tokens long, peak_memory double""",
    "language_models": """
        model_id long, model_name string, pieces array<string>, decay array<float>, embedding array<float>,
        head array<float>, layers array<float>""",
    "saved_adapters": """
        adapter_id long, adapter_path string, model_name string, adapter_rank int, down array<float>,
        up array<float>""",
}

_ROW_KEYS = {
    "raw_pairs": ["pair_id"],
    "example_lines": ["line_id"],
    "teacher_calls": ["request_id", "attempt"],
}
# Spark's minimum split size for file scans, in bytes.
_SMALLEST_SPLIT = 4 * 1024 * 1024


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a Parquet file or directory under ``base_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        verbatim(table_path(base_dir, name))
    )


def read_texts(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for text scanning or parsing.

    A table too small to give every core a split is repartitioned by its row key, which also
    co-locates duplicate rows. Larger tables are not shuffled.
    """
    df = read_table(spark, base_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(df) < num_cores * _SMALLEST_SPLIT / 2:
        return df.repartition(num_cores, *_ROW_KEYS[name])
    return df
