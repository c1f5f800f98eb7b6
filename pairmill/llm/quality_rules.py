"""Interpretable quality rules learned from labels, expressed as a decision list over text statistics.

RIPPER-style sequential covering (Cohen, ICML 1995) grows a conjunction of thresholds on two thirds of the
remaining examples, prunes it on the other third, removes the covered examples and repeats. The list compiles to a
single ``CASE`` expression, so applying it needs no Python UDF. Each row is evaluated independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit

from pairmill.llm.samples import SampleLimit, labelled_sample
from pairmill.llm.text_statistics import text_statistics

SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=64 << 20)
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "double(n_words)",
}
_PRUNING_DIVISOR = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one of the ``FEATURES``: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, examples: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that satisfy the condition. Columns must be in ``FEATURES`` order."""
        return (
            examples[:, list(FEATURES).index(self.feature)] > self.threshold
        ) == self.above

    def sql(self) -> str:
        """Return the condition as a SQL predicate over the text statistics columns."""
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules, evaluated in order. Documents that match no rule are kept."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Return the description of the first rule that matches a row of statistics, or null if none does."""
        branches = (
            f"WHEN {' AND '.join(condition.sql() for condition in rule)} THEN '{' and '.join(map(str, rule))}'"
            for rule in self.rules
        )
        return (
            expr(f"CASE {' '.join(branches)} END")
            if self.rules
            else lit(None).cast("string")
        )


def _coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    return np.all(
        [
            np.ones(len(examples), bool),
            *(condition.holds(examples) for condition in rule),
        ],
        axis=0,
    )


def _best_condition(examples: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Find the split with the highest FOIL gain, midway between two adjacent values. Ties keep the first split."""
    best_condition, best_gain = None, 1e-9
    for feature, values in zip(FEATURES, examples.T):
        order = np.argsort(values)
        values = values[order]
        cumulative_bad = np.cumsum(is_bad[order])
        splits = np.flatnonzero(values[1:] > values[:-1])
        counts_below = (cumulative_bad[splits], splits + 1)
        counts_above = (is_bad.sum() - cumulative_bad[splits], len(is_bad) - splits - 1)
        for above, (num_bad, num_covered) in (
            (True, counts_above),
            (False, counts_below),
        ):
            gains = num_bad * np.log2(num_bad.clip(min=1) / num_covered / is_bad.mean())
            if gains.max(initial=0) > best_gain:
                split = splits[gains.argmax()]
                best_gain = gains.max()
                best_condition = Condition(
                    feature, above, float(values[split : split + 2].mean())
                )
    return best_condition


def _grow_rule(examples: np.ndarray, is_bad: np.ndarray, max_conditions: int) -> Rule:
    rule: Rule = ()
    while (
        len(rule) < max_conditions
        and is_bad.any()
        and (condition := _best_condition(examples, is_bad))
    ):
        rule = (*rule, condition)
        covered = condition.holds(examples)
        examples = examples[covered]
        is_bad = is_bad[covered]
    return rule


def _prune_rule(rule: Rule, examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the rule prefix with the highest accuracy on the examples, preferring the shortest on ties."""
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return max(
        prefixes,
        key=lambda prefix: np.where(is_bad, 1, -1)[
            _coverage_mask(prefix, examples)
        ].sum(),
        default=rule,
    )


def sequential_covering(
    examples: np.ndarray,
    is_bad: np.ndarray,
    max_rules: int = 20,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that cover the bad examples, stopping when a rule's precision on its pruning set is 50% or less."""
    rules: list[Rule] = []
    while is_bad.any() and len(rules) < max_rules:
        prune_mask = (
            np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % _PRUNING_DIVISOR
            == _PRUNING_DIVISOR - 1
        )
        rule = _prune_rule(
            _grow_rule(examples[~prune_mask], is_bad[~prune_mask], max_conditions),
            examples[prune_mask],
            is_bad[prune_mask],
        )
        covered = _coverage_mask(rule, examples)
        if (
            not rule
            or 2 * is_bad[covered & prune_mask].sum() <= (covered & prune_mask).sum()
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _with_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, the text statistics and ``base_failed``.

    The ``inline`` generator prevents the optimizer from recomputing the statistics for every reference.
    """
    stats_df = docs.select(*columns, inline(array(text_statistics(col("text")))))
    return stats_df.withColumn("base_failed", expr(BASE_FAILED))


def learn_rules(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SAMPLE_LIMIT
) -> DecisionList:
    """Learn rules from a sample of ``docs`` with ``labels (doc_id, label)``, where 1 is good and any other value is bad.

    Documents that fail the base checks are excluded, since no rule is needed to reject them. The list is empty
    unless both classes are present.
    """
    sample_df = _with_statistics(
        labelled_sample(docs, labels, limit), "draw", "label"
    ).where("NOT base_failed")
    rows = sorted(
        sample_df.selectExpr("draw", "label != 1", *FEATURES.values()).collect()
    )
    examples = np.array([row[2:] for row in rows]).reshape(-1, len(FEATURES))
    return sequential_covering(examples, np.array([row[1] for row in rows], bool))


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching learned rule).

    A text fails the base checks if it has fewer than ten words (including null text) or over 20% repeated words.
    Long texts are not truncated. Each input row, including duplicates, produces one row; other columns are ignored.
    """
    evaluated_df = _with_statistics(docs, "doc_id").withColumn(
        "rejected_by", rules.first_match()
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )
