"""Quality filtering and reporting, based on six rules for pair length and refusals."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    element_at,
    expr,
    instr,
    least,
    length,
    lit,
    nullif,
    posexplode,
    regexp_substr,
    substring,
    try_divide,
    when,
)

from pairmill.errors import SettingsError
from pairmill.functions.refusals import REFUSAL_PATTERNS, is_refusal, refusal_regex
from pairmill.functions.text import fingerprint, word_count
from pairmill.operators.barrier import with_pushdown_barrier
from pairmill.settings import DEFAULTS

KEPT = "kept"
REJECTIONS = (
    "empty",
    "short_output",
    "long_output",
    "short_instruction",
    "long_instruction",
    "refusal",
)
VERDICTS = (*REJECTIONS, KEPT)


@dataclass(frozen=True)
class QualityRules:
    """Inclusive word count bounds and the refusal filter flag. Each is a constant, or a column for per-row settings."""

    min_output_tokens: int | Column = DEFAULTS.min_output_tokens
    max_output_tokens: int | Column = DEFAULTS.max_output_tokens
    min_instruction_tokens: int | Column = DEFAULTS.min_instruction_tokens
    max_instruction_tokens: int | Column = DEFAULTS.max_instruction_tokens
    filter_refusals: bool | Column = DEFAULTS.filter_refusals

    @classmethod
    def from_columns(cls) -> QualityRules:
        """Create rules that read each setting from the column of the same name."""
        return cls(*map(col, RULE_SETTINGS))

    def failures(self) -> dict[str, Column]:
        """Map each rejection reason, in order of precedence, to its condition on the quality metric columns."""
        output_words = col("output_words")
        instruction_words = col("instruction_words")
        return {
            "empty": output_words == 0,
            "short_output": output_words < self.min_output_tokens,
            "long_output": output_words > self.max_output_tokens,
            "short_instruction": instruction_words < self.min_instruction_tokens,
            "long_instruction": instruction_words > self.max_instruction_tokens,
            "refusal": col("refuses") & self.filter_refusals,
        }

    def verdict(self) -> Column:
        """Return the first rejection reason that matches a pair's quality metrics, or ``kept`` if none does."""
        reasons = (
            when(condition, reason) for reason, condition in self.failures().items()
        )
        return coalesce(*reasons, lit(KEPT))


RULE_SETTINGS = tuple(rule.name for rule in fields(QualityRules))
DEFAULT_RULES = QualityRules()


def with_quality_metrics(pairs: DataFrame) -> DataFrame:
    """Add the metric columns that the rules evaluate: ``output_words``, ``instruction_words`` and ``refuses``."""
    return with_pushdown_barrier(
        pairs,
        output_words=word_count("output"),
        instruction_words=word_count("instruction"),
        refuses=is_refusal("output"),
    )


def with_verdict(pairs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add the quality metrics and the ``verdict`` to rows with an ``instruction`` and an ``output``."""
    return with_quality_metrics(pairs).withColumn("verdict", rules.verdict())


def filter_by_quality(
    pairs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the pairs that pass every quality rule."""
    return (
        with_verdict(pairs, rules).where(col("verdict") == KEPT).select(*pairs.columns)
    )


def compute_rule_flags(
    metrics: DataFrame, key: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each rule independently on the quality metrics, returning one flag per rule and a failure count."""
    failures = rules.failures()
    flags = (
        condition.alias("is_empty" if reason == "empty" else reason)
        for reason, condition in failures.items()
    )
    failed_count = reduce(
        operator.add, (condition.cast("int") for condition in failures.values())
    )
    return metrics.select(key, *flags, failed_count.alias("rules_failed"))


def compute_quality_funnel(verdicts: DataFrame) -> DataFrame:
    """Return each verdict's pair count (even if zero), its share, and the pairs remaining after that stage."""
    counts = verdicts.agg(
        array(*(count_if(col("verdict") == verdict) for verdict in VERDICTS)).alias(
            "counts"
        )
    )
    stages = counts.select(
        "counts", posexplode(lit(list(VERDICTS))).alias("stage", "verdict")
    )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

    stage_no = col("stage") + 1
    pair_count = element_at("counts", stage_no)
    total_count = sum_array(col("counts"))
    rejected_count = sum_array(
        F.slice("counts", 1, least(stage_no, lit(len(REJECTIONS))))
    )
    return stages.select(
        "verdict",
        stage_no.alias("stage_no"),
        pair_count.alias("pairs"),
        try_divide(pair_count, total_count).alias("pair_share"),
        (total_count - rejected_count).alias("remaining"),
    )


def find_refusal_matches(pairs: DataFrame, key: str) -> DataFrame:
    """Return the leftmost match of each refusal pattern in each output, flagging matches inside a longer word."""
    patterns = [lit(refusal_regex(pattern)) for pattern in REFUSAL_PATTERNS]
    matches = array(*(regexp_substr("output", pattern) for pattern in patterns))
    match_start = col("match_start")
    matched_text = col("matched_text")
    prev_char = when(match_start > 1, substring("output", match_start - 1, 1))
    next_char = substring("output", match_start + length(matched_text), 1)
    return (
        pairs.where(is_refusal("output"))
        .select(key, "output", posexplode(matches).alias("pattern", "matched_text"))
        .where(matched_text.isNotNull())
        # regexp_instr counts UTF-16 code units; instr counts code points.
        .withColumn("match_start", instr("output", matched_text))
        .select(
            key,
            (col("pattern") + 1).alias("pattern_no"),
            matched_text,
            match_start,
            concat_ws("", prev_char, next_char).rlike("[A-Za-z]").alias("inside_word"),
        )
    )


def sweep_length_bounds(
    pairs: DataFrame,
    key: str,
    minimums: Sequence[int],
    maximums: Sequence[int],
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the distinct pairs, outputs and seeds that pass the filter for each combination of output length bounds.

    Metrics are computed once per pair and encoded as a bitmask with one bit per combination. The bitmasks are
    then merged per pair, per output and per seed in a single shuffle, whose size does not depend on the grid.
    """
    grid = list(product(minimums, maximums))
    if not 0 < len(grid) < 64:
        raise SettingsError(
            f"A sweep covers 1 to 63 combinations of bounds, not {len(grid)}."
        )
    loosest_rules = replace(
        rules, min_output_tokens=min(minimums), max_output_tokens=max(maximums)
    )
    bitmask_sql = " + ".join(
        f"if(output_words between {lo:d} and {hi:d}, {1 << i}L, 0L)"
        for i, (lo, hi) in enumerate(grid)
    )
    distinct_exprs = {
        "kept_pairs": col(key).cast("string").cast("binary"),
        "different_outputs": fingerprint("output"),
        "seeds_covered": nullif("source_seed", lit("")).cast("binary"),
    }
    counts_by_bitmask = (
        with_verdict(pairs, loosest_rules)
        .where(col("verdict") == KEPT)
        .select(
            expr(bitmask_sql).alias("bits"),
            posexplode(array(*distinct_exprs.values())).alias("kind", "value"),
        )
        .where(col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("kind", "bits")
        .count()
    )
    # Add a zero-count row so that every combination is reported even if no pair passes.
    placeholder = pairs.sparkSession.sql("select 0 as kind, 0L as bits, 0L as count")
    totals = (
        F.sum(expr(f"if(kind = {kind}, count * getbit(bits, bit), 0)"))
        for kind in range(len(distinct_exprs))
    )
    return (
        counts_by_bitmask.unionByName(placeholder)
        .select("*", posexplode(lit(list(map(list, grid)))).alias("bit", "bounds"))
        .groupBy(expr("bounds[0] as min_words"), expr("bounds[1] as max_words"))
        .agg(*(total.alias(name) for name, total in zip(distinct_exprs, totals)))
    )
