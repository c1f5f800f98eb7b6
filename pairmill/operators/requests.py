"""Expand seeds into teacher requests and split the requests into batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    replace,
    sequence,
    when,
)

from pairmill.functions.draws import draw, seeded_random_int
from pairmill.settings import DEFAULTS, RANDOM_SEED

# Template numbers are 1-based. The first template leaves the seed unchanged.
PARAPHRASE_TEMPLATES = (
    "{seed}",
    "Can you explain: {seed}",
    "In simple terms, {seed}",
    "I'd like to understand {seed}",
    "Help me understand this: {seed}",
    "What's the best way to think about {seed}?",
)

BATCH_KEYS = ("experiment_id", "batch_no")
REQUEST_SETTINGS = ("samples_per_seed", "augment", "batch_size")


def expand_seeds(
    seeds: DataFrame,
    samples_per_seed: int | Column = DEFAULTS.samples_per_seed,
    augment: bool | Column = DEFAULTS.augment,
    *,
    identity: Sequence[str] = ("line_id",),
    random_seed: int = RANDOM_SEED,
) -> DataFrame:
    """Explode each ``seed`` into samples with ``sample_no``, ``template_no``, ``instruction`` and ``source_seed``.

    Each line uses its own random permutation of the templates; further samples pick templates with replacement.
    Without ``augment``, or with a single sample, the instruction is the unmodified seed. Template selection is
    deterministic given ``random_seed`` and the ``identity`` columns, so a resumed run produces the same instructions.
    """
    num_samples = lit(samples_per_seed)
    sample_no = col("sample_no")
    num_templates = len(PARAPHRASE_TEMPLATES)
    sort_keys_sql = ", ".join(
        f"struct(xxhash64(_line, {i}) as lot, {i} as no)"
        for i in range(1, num_templates + 1)
    )
    template_no = (
        when(~lit(augment) | (num_samples == 1), 1)
        .when(sample_no <= num_templates, element_at("_templates", sample_no)["no"])
        .otherwise(
            seeded_random_int(
                num_templates, "extra template", random_seed, "_line", sample_no
            )
            + 1
        )
    )
    template = element_at(lit(list(PARAPHRASE_TEMPLATES)), col("template_no"))
    return (
        seeds.withColumn("_line", draw("templates", random_seed, *identity))
        .selectExpr("*", f"sort_array(array({sort_keys_sql})) as _templates")
        .withColumn(
            "sample_no", explode(when(num_samples > 0, sequence(lit(1), num_samples)))
        )
        .withColumn("template_no", template_no)
        .withColumn("instruction", replace(template, lit("{seed}"), "seed"))
        .withColumnRenamed("seed", "source_seed")
        .drop("_line", "_templates")
    )


def num_batches(count_sql: str) -> Column:
    """Return the number of ``batch_size`` batches needed for a request count given as a SQL expression."""
    return expr(
        f"if(batch_size > 0, ({count_sql} + batch_size - 1) div batch_size, null)"
    )


def build_batched_requests(
    seeds: DataFrame, random_seed: int = RANDOM_SEED
) -> DataFrame:
    """Expand numbered seeds using their per-row settings, adding a 1-based ``request_no`` and ``batch_no``.

    Every seed of an experiment has the same number of samples, so both are derived from ``seq`` without a shuffle.
    """
    identity = ["experiment_id", "listing", "line_id"]
    return (
        expand_seeds(
            seeds,
            col("samples_per_seed"),
            col("augment"),
            identity=identity,
            random_seed=random_seed,
        )
        .withColumn("request_no", expr("(seq - 1) * samples_per_seed + sample_no"))
        .withColumn("batch_no", num_batches("request_no"))
    )


def summarize_batches(requests: DataFrame) -> DataFrame:
    """Return one summary row per batch. ``splits_seed`` flags batches that end partway through a seed's samples."""
    return requests.groupBy(*BATCH_KEYS).agg(
        F.min("request_no").alias("first_request_no"),
        count("*").cast("int").alias("requests"),
        min_by("source_seed", "request_no").alias("first_seed"),
        max_by("source_seed", "request_no").alias("last_seed"),
        max_by(expr("sample_no < samples_per_seed"), "request_no").alias("splits_seed"),
    )
