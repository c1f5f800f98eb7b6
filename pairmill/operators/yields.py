"""Generation yield metrics by batch, teacher, seed and deduplication scope.

Each function takes a log of pairs keyed by ``pair_id`` and counts duplicate rows once.
Verdicts and fingerprints are shuffled instead of the output text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    least,
    lit,
    min_by,
    struct,
    when,
)

from pairmill.functions.text import null_to_empty
from pairmill.operators.dedup import with_verdict_and_fingerprint
from pairmill.operators.quality import (
    DEFAULT_RULES,
    KEPT,
    REJECTIONS,
    VERDICTS,
    QualityRules,
)
from pairmill.reporting import value_count_exprs

_DEDUP_SCOPES = {"batch": "batch_id", "experiment": "experiment_id", "all": "0L"}


def compute_batch_yield(
    pairs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count total pairs, rejections by reason, duplicates and retained pairs for each batch."""
    verdict_counts = value_count_exprs("verdict", VERDICTS)
    retained_count = count_distinct("fingerprint")
    return (
        with_verdict_and_fingerprint(pairs, rules)
        .select("pair_id", "batch_id", "verdict", "fingerprint")
        .distinct()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("pairs"),
            *(
                verdict_counts[reason].alias(
                    "empty_output" if reason == "empty" else reason
                )
                for reason in REJECTIONS
            ),
            (verdict_counts[KEPT] - retained_count).alias("duplicates"),
            retained_count.alias("survivors"),
        )
    )


def compute_teacher_yield(
    pairs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each teacher model's yield after quality filtering and exact deduplication."""
    verdict_counts = value_count_exprs("verdict", VERDICTS)
    distinct_output_count = count_distinct("fingerprint")
    return (
        with_verdict_and_fingerprint(pairs, rules)
        .select(
            "pair_id",
            null_to_empty("teacher_model").alias("teacher_model"),
            "verdict",
            "output_words",
            "fingerprint",
        )
        .distinct()
        .groupBy("teacher_model")
        .agg(
            F.count("*").alias("pairs"),
            verdict_counts["empty"].alias("empty_outputs"),
            verdict_counts["refusal"].alias("refusals"),
            verdict_counts[KEPT].alias("kept"),
            distinct_output_count.alias("different_outputs"),
            (distinct_output_count / F.count("*")).alias("yield_rate"),
            avg(when(col("verdict") == KEPT, col("output_words"))).alias(
                "mean_kept_words"
            ),
        )
    )


def compare_dedup_scopes(
    pairs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per experiment, the kept pairs that exact deduplication removes at batch, experiment and global scope."""
    # Use pair_id as a fourth scope to get the distinct input count from the same aggregation.
    scopes = {"pair": "pair_id", **_DEDUP_SCOPES}
    stack_args = ", ".join(f"'{scope}', {key}" for scope, key in scopes.items())
    return (
        with_verdict_and_fingerprint(pairs, rules)
        .where(col("verdict") == KEPT)
        .selectExpr("*", f"stack({len(scopes)}, {stack_args}) as (scope, scope_id)")
        .groupBy("scope", "scope_id", "fingerprint")
        .agg(min_by("experiment_id", "pair_id").alias("experiment_id"))
        .groupBy("experiment_id")
        .agg(
            *(
                count.alias(scope)
                for scope, count in value_count_exprs("scope", scopes).items()
            )
        )
        .unpivot(
            ["experiment_id", "pair"], list(_DEDUP_SCOPES), "dedup_scope", "pairs_out"
        )
        .selectExpr(
            "experiment_id",
            "dedup_scope",
            "pair as pairs_in",
            "pair - pairs_out as removed",
            "pairs_out",
        )
    )


def find_zero_yield_seeds(
    pairs: DataFrame, stored_pairs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return seeds that have no kept or stored pairs, with their most common rejection reason.

    Every resumed run retries these seeds.
    """
    verdict_counts = value_count_exprs("verdict", VERDICTS)
    top_rejection = least(
        *(
            struct(
                (-verdict_counts[reason]).alias("fewer"), lit(reason).alias("reason")
            )
            for reason in REJECTIONS
        )
    )
    return (
        with_verdict_and_fingerprint(pairs.where("source_seed != ''"), rules)
        .selectExpr(
            "pair_id",
            "source_seed",
            "batch_id",
            "verdict",
            "date(generated_at) as tried",
        )
        .distinct()
        .groupBy("source_seed")
        .agg(
            F.count("*").alias("pairs"),
            count_distinct("batch_id").alias("batches"),
            top_rejection["reason"].alias("main_verdict"),
            (-top_rejection["fewer"]).alias("main_verdict_pairs"),
            F.max("tried").alias("last_tried"),
            verdict_counts[KEPT].alias("kept"),
        )
        .where("kept = 0")
        .drop("kept")
        .join(stored_pairs.select("source_seed").distinct(), "source_seed", "left_anti")
    )
