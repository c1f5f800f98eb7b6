"""Tests for quality rules and sketch-based estimates over a pair log. All test data is synthetic."""

import pytest
from pyspark.sql.functions import count_distinct

from pairmill.errors import SettingsError
from pairmill.functions.refusals import REFUSAL_PATTERNS, is_refusal, opens_with_cue
from pairmill.operators import quality, sketches
from pairmill.operators.quality import QualityRules
from pairmill.session import create_local_df
from tests.support import make_answer, collect_tuples

QUESTION = "Why so?"


def _pairs(spark, pairs):
    return create_local_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair_id long, instruction string, output string",
    )


def _verdicts(spark, pairs, rules=quality.DEFAULT_RULES):
    return [
        verdict
        for _, verdict in collect_tuples(
            quality.with_verdict(_pairs(spark, pairs), rules), "pair_id", "verdict"
        )
    ]


def test_bounds_are_inclusive_and_first_failed_rule_sets_verdict(spark):
    cases = {
        ("", None): "empty",
        (QUESTION, "\t\n"): "empty",
        ("", "I'm sorry " + make_answer("a", 37)): "short_output",
        (QUESTION, make_answer("a", 40)): "kept",
        (make_answer("q", 200), make_answer("a", 600)): "kept",
        (make_answer("q", 201), make_answer("a", 601)): "long_output",
        ("Why?", "I'm sorry " + make_answer("a")): "short_instruction",
        (make_answer("q", 201), "I'm sorry " + make_answer("a")): "long_instruction",
        (QUESTION, make_answer("a", 500) + " as an aid"): "refusal",
        ("I'm sorry to ask", make_answer("a")): "kept",
    }
    assert _verdicts(spark, cases) == list(cases.values())


def test_relaxed_rules_still_reject_empty_output(spark):
    rules = QualityRules(
        min_output_tokens=0, min_instruction_tokens=0, filter_refusals=False
    )
    assert _verdicts(spark, [("", " "), ("", "I'm sorry")], rules) == ["empty", "kept"]


def test_custom_refusal_pattern_matches_without_cue_prefix(spark):
    assert all(map(opens_with_cue, REFUSAL_PATTERNS)) and not opens_with_cue("declined")
    pairs_df = _pairs(
        spark, [(QUESTION, "DECLINED"), (QUESTION, "I am sorry"), (QUESTION, "Gladly")]
    )
    assert collect_tuples(
        pairs_df.where(is_refusal("output", [*REFUSAL_PATTERNS, "declined"])), "pair_id"
    ) == [(0,), (1,)]


def test_quality_funnel_includes_zero_count_stages(spark):
    funnel_df = quality.compute_quality_funnel(
        quality.with_verdict(
            _pairs(spark, [(QUESTION, ""), *[(QUESTION, make_answer("a"))] * 3])
        )
    )
    assert collect_tuples(
        funnel_df, "stage_no", "pairs", "pair_share", "remaining"
    ) == [
        (1, 1, 0.25, 3),
        *((stage, 0, 0.0, 3) for stage in range(2, 7)),
        (7, 3, 0.75, 3),
    ]


def test_refusal_matches_are_leftmost_longest_with_code_point_offsets(spark):
    pairs_df = _pairs(
        spark, [(QUESTION, "🙂🙂 As an AI language model, as an aid. Hi'm sorry")]
    )
    assert collect_tuples(quality.find_refusal_matches(pairs_df, "pair_id")) == [
        (0, 1, "i'm sorry", 41, True),
        (0, 2, "As an AI language model", 4, False),
    ]


def test_length_bound_sweep_rejects_too_many_combinations(spark):
    with pytest.raises(SettingsError, match="63"):
        quality.sweep_length_bounds(_pairs(spark, []), "pair_id", range(8), range(8))


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    output_expr = "if(id % 3 = 0, 'stock', if(id % 400 = 1, 'rare', if(id % 300 = 1, ' Recurring', string(id))))"
    pairs_df = spark.range(150_000, numPartitions=5).selectExpr(
        "id % 2 as experiment_id",
        f"'{QUESTION}' as instruction",
        f"{output_expr} as output",
        "string(id div 3) as source_seed",
    )
    assert collect_tuples(sketches.find_frequent_outputs(pairs_df)) == [
        ("recurring", 375, False),
        ("stock", 50_000, False),
    ]

    rules = QualityRules(min_output_tokens=1)
    estimates = collect_tuples(sketches.estimate_distinct_counts(pairs_df, rules))
    exact_counts = pairs_df.agg(
        count_distinct("output"), count_distinct("source_seed")
    ).first()
    assert estimates[-1][1:] == pytest.approx(tuple(exact_counts), rel=0.05)
    assert (
        collect_tuples(
            sketches.estimate_distinct_counts(
                pairs_df.union(pairs_df).repartition(3), rules
            )
        )
        == estimates
    )
