"""Tests for expanding seeds into requests."""

from collections import Counter

import pytest

from pairmill.operators.requests import expand_seeds
from tests.support import assert_uniform, group_rows, collect_tuples


def _make_seeds(spark, count, seed="Same seed?"):
    return spark.range(count).selectExpr("id as line_id", f"r'{seed}' as seed")


def test_template_sampling_is_uniform_and_independent_across_lines(spark):
    rows = sorted(
        expand_seeds(_make_seeds(spark, 6000), 8)
        .select("line_id", "sample_no", "template_no")
        .collect()
    )
    draws = [
        tuple(row.template_no for row in line_rows)
        for line_rows in group_rows(rows, "line_id").values()
    ]
    assert_uniform(Counter(draw[:3] for draw in draws), 120)
    assert_uniform(Counter((draw[0], *draw[6:]) for draw in draws), 216)
    assert_uniform(
        Counter((draw[0], next_draw[0]) for draw, next_draw in zip(draws, draws[1:])),
        36,
    )


def test_sampling_depends_only_on_line_and_random_seed(spark):
    all_rows = collect_tuples(expand_seeds(_make_seeds(spark, 200)))
    assert (
        collect_tuples(
            expand_seeds(_make_seeds(spark, 200).repartition(7).where("line_id >= 100"))
        )
        == all_rows[300:]
    )
    assert (
        collect_tuples(expand_seeds(_make_seeds(spark, 200), random_seed=1)) != all_rows
    )


def test_seed_is_substituted_into_templates_literally(spark):
    seed = r"Cost {seed} $1 \n"
    assert set(
        collect_tuples(expand_seeds(_make_seeds(spark, 1, seed), 6), "instruction")
    ) >= {
        (seed,),
        (f"What's the best way to think about {seed}?",),
    }


@pytest.mark.parametrize(
    ("samples", "augment", "rows"),
    [(1, True, 20), (4, False, 80), (0, True, 0), (-1, False, 0)],
)
def test_seed_is_unchanged_with_single_sample_or_augmentation_disabled(
    spark, samples, augment, rows
):
    assert (
        collect_tuples(
            expand_seeds(_make_seeds(spark, 20), samples, augment), "instruction"
        )
        == [("Same seed?",)] * rows
    )
