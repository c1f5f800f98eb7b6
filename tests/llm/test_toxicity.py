"""Tests for toxic passage detection (checked against brute force) and calibration. The insults are made-up words."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit, size, unhex

from pairmill.llm.arrays import Ragged, lengths_to_offsets
from pairmill.llm.lexicon import (
    MIN_EVIDENCE,
    POINTS_PER_NAT,
    fit_lexicons,
    deduplicated_examples,
    tokenize_words,
)
from pairmill.llm.segments import maximal_segments
from pairmill.llm.toxicity import (
    TAIL_FROM,
    TailDistribution,
    fit_toxicity_model,
    remove_toxic_passages,
    toxic_passages,
    with_toxicity,
)
from pairmill.session import create_local_df
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    make_documents_df,
    mutate_text,
    make_edge_case_texts,
    make_sentence,
)
from tests.support import to_multiset, physical_plan, collect_tuples

INSULTS = ["grubmonk", "snarfwit", "blörk", "жлобыр"]


def make_toxic_text(rng, num_words, num_insults):
    words = make_sentence(rng, num_words).split()
    for _ in range(num_insults):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, labels):
    return create_local_df(spark, list(enumerate(labels)), "doc_id long, label int")


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (i % 5 == 0, make_toxic_text(rng, rng.randint(20, 200), 3 * (i % 5 == 0)))
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [int(is_toxic) for is_toxic, _ in examples]
    return fit_toxicity_model(
        documents(spark, [text for _, text in examples]), make_labels_df(spark, labels)
    )


def segments_by_definition(scores):
    """Find by brute force the segments that outscore all their subsegments and lie in no other such segment."""
    spans = list(combinations(range(len(scores) + 1), 2))

    def get_subspans(span):
        return [
            other
            for other in spans
            if other != span and span[0] <= other[0] and other[1] <= span[1]
        ]

    def score_span(span):
        return sum(scores[slice(*span)])

    candidates = [
        span
        for span in spans
        if score_span(span) > max(map(score_span, [(0, 0), *get_subspans(span)]))
    ]
    return [
        (*span, score_span(span))
        for span in candidates
        if not any(span in get_subspans(other) for other in candidates)
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(2)
    rows = [[rng.randint(-4, 3) for _ in range(rng.randint(0, 14))] for _ in range(400)]
    offsets = lengths_to_offsets([len(row) for row in rows])
    actual = maximal_segments(
        Ragged(np.array([score for row in rows for score in row]), offsets)
    )
    segments_by_row = zip(offsets, map(segments_by_definition, rows))
    expected = [
        (offset + start, offset + end, score)
        for offset, segments in segments_by_row
        for start, end, score in segments
    ]
    assert list(zip(*actual)) == expected


def test_segment_scan_runs_in_linear_time_when_no_segments_merge():
    scores = np.tile([1, -2], 300_000)
    assert (
        len(maximal_segments(Ragged(scores, np.array([0, len(scores)]))).starts)
        == 300_000
    )


def test_log_odds_match_reference_counts(spark, examples):
    toxic_counts, clean_counts = (
        Counter(
            w for label, text in examples if label == target for w in set(text.split())
        )
        for target in (1, 0)
    )
    toxic_fraction = toxic_counts.total() / (
        toxic_counts.total() + clean_counts.total()
    )
    words = sorted(toxic_counts | clean_counts)

    def score_word(toxic_count, clean_count):
        classes = [
            (max(toxic_count, 0), toxic_fraction),
            (max(clean_count, 0), 1 - toxic_fraction),
        ]
        total_count = sum(count for count, _ in classes)
        g_statistic = 2 * sum(
            count * math.log(count / (total_count * fraction))
            for count, fraction in classes
            if count
        )
        rates = [(count + 0.5 * fraction) / fraction for count, fraction in classes]
        return round(math.log(rates[0] / rates[1]) * POINTS_PER_NAT) * (
            g_statistic >= MIN_EVIDENCE
        )

    lexicons = fit_lexicons(
        create_local_df(spark, examples, "toxic boolean, text string").repartition(3),
        prior=0.5,
    )
    hashes = tokenize_words(pa.array([" ".join(words)]))[1].hashes.values
    assert lexicons.whole.points_of(hashes).tolist() == [
        score_word(toxic_counts[w], clean_counts[w]) for w in words
    ]
    assert lexicons.without_toxic.points_of(hashes).tolist() == [
        score_word(toxic_counts[w] - 1, clean_counts[w]) for w in words
    ]
    assert lexicons.without_clean.points_of(hashes).tolist() == [
        score_word(toxic_counts[w], clean_counts[w] - 1) for w in words
    ]


def test_classifies_unseen_toxic_and_clean_texts_at_any_length(spark, model):
    rng = random.Random(3)
    cases = [
        (num_words, num_insults)
        for num_words in (8, 60, 400, 5000)
        for num_insults in (0, 0, 0, 3, 6)
    ]
    scored_df = with_toxicity(
        documents(spark, [make_toxic_text(rng, *case) for case in cases]), model
    )
    assert [
        score >= 0.5
        for _, score in collect_tuples(scored_df, "doc_id", "toxicity.score")
    ] == [n > 0 for _, n in cases]
    assert (
        "Exchange" not in physical_plan(scored_df)
        and physical_plan(scored_df).count("ArrowEvalPython") == 1
    )


def test_locates_passages_regardless_of_case_and_punctuation(spark, model):
    filler = make_sentence(random.Random(4), 300)
    passages = ["GRUBMONK, you “Snarfwit", "BLÖRK", "Жлобыр—blörk"]
    text = f"é «{passages[0]}” {filler} ({passages[1]}) {filler * 2000} {passages[2]}"
    ((spans,),) = collect_tuples(
        with_toxicity(documents(spark, [text]), model), "toxicity.passages"
    )
    assert [
        text.encode()[span.start : span.end].decode() for span in spans
    ] == passages[::2]
    ((spans,),) = collect_tuples(
        with_toxicity(documents(spark, [text[:3000]]), model), "toxicity.passages"
    )
    assert [
        text.encode()[span.start : span.end].decode() for span in spans
    ] == passages[:2]


def test_lists_and_removes_passages_in_single_pass_preserving_other_data(spark, model):
    filler = make_sentence(random.Random(4), 300)
    passages = ["GRUBMONK, you “Snarfwit", "Жлобыр—blörk"]
    toxic_text = f"é «{passages[0]}” {filler} {passages[1]}"
    cleaned_text = f"é «” {filler} "
    rows = [
        *enumerate(make_edge_case_texts()),
        (50, toxic_text),
        (50, toxic_text),
        (None, toxic_text),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("toxicity", lit("old"))
    passages_df = toxic_passages(docs_df, model)
    cleaned_df = remove_toxic_passages(docs_df, model)
    assert [
        physical_plan(df).count("ArrowEvalPython") for df in (passages_df, cleaned_df)
    ] == [1, 1]
    assert to_multiset(collect_tuples(passages_df, "doc_id", "passage")) == to_multiset(
        (doc_id, passage) for doc_id in (50, 50, None) for passage in passages
    )
    expected = (
        (doc_id, cleaned_text if text == toxic_text else text, "old")
        for doc_id, text in rows
    )
    assert cleaned_df.columns == docs_df.columns and to_multiset(
        collect_tuples(cleaned_df, "doc_id", "text", "toxicity")
    ) == to_multiset(expected)
    assert (
        toxic_passages(docs_df.limit(0), model).collect()
        == remove_toxic_passages(docs_df.limit(0), model).collect()
        == []
    )

    # Deliberately prepend an invalid UTF-8 byte, which must not shift the removed spans.
    malformed_df = docs_df.where("doc_id is null").withColumn(
        "text", expr("string(unhex('FF')) || text")
    )
    assert collect_tuples(remove_toxic_passages(malformed_df, model), "text") == [
        (f"\N{REPLACEMENT CHARACTER}{cleaned_text}",)
    ]


def test_tail_distribution_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(5)
    rows = [
        ([TAIL_FROM + float(e) for e in rng.exponential(1 / 0.7, rng.poisson(2))],)
        for _ in range(3000)
    ]
    scan_expr = "struct(1000L as n_words, transform(scores, score -> named_struct('score', score)) as segments) as scan"
    scans_df = create_local_df(spark, rows, "scores array<double>").selectExpr(
        scan_expr
    )
    tail = TailDistribution.fit(scans_df)
    assert (tail.rate, tail.decay) == (
        pytest.approx(0.002, rel=0.05),
        pytest.approx(0.7, rel=0.05),
    )
    assert scans_df.agg(avg(size(tail.passages(col("scan"))))).first()[
        0
    ] == pytest.approx(0.1, rel=0.2)


def test_near_duplicate_training_examples_are_deduplicated(spark):
    rng = random.Random(6)
    base_text = make_toxic_text(rng, 400, 5)
    texts = [mutate_text(rng, base_text, 2) for _ in range(100)] + [
        make_sentence(rng, 50) for _ in range(20)
    ]
    docs_df = make_documents_df(
        spark,
        [*enumerate(texts), (100, texts[100]), (None, "No id."), (500, "No label.")],
    )
    labels_df = make_labels_df(spark, [1] * 100 + [0] * 19 + [None]).union(
        make_labels_df(spark, [0])
    )
    counts = Counter(
        is_toxic
        for (is_toxic,) in collect_tuples(
            deduplicated_examples(docs_df, labels_df), "toxic"
        )
    )
    assert counts[False] == 19 and 1 <= counts[True] <= 3


def test_edge_case_rows_score_as_clean_and_preserve_columns(spark, model):
    texts = make_edge_case_texts()
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (3, texts[3]), (None, None)]
    ).withColumn("toxicity", lit("old"))
    malformed_df = docs_df.limit(1).withColumn(
        "text", unhex(lit("61E2")).cast("string")
    )
    rows = with_toxicity(docs_df.union(malformed_df), model).collect()
    assert len(rows) == len(texts) + 3 and all(
        row[name] == "extra" for row in rows for name in CLASHING_COLUMNS
    )
    assert {(row.toxicity.p_value, len(row.toxicity.passages)) for row in rows} == {
        (1, 0)
    }
    assert all(0 < row.toxicity.score < 0.05 for row in rows)
    assert with_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "marks, low, high", [([], 0.33, 0.34), ([0] * 9, 0, 0.1), ([1] * 9, 0.8, 1)]
)
def test_score_is_constant_without_both_label_classes(
    spark, examples, marks, low, high
):
    docs_df = documents(spark, [text for _, text in examples[:12]])
    scored_df = with_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, marks))
    )
    ((score,),) = set(collect_tuples(scored_df, "toxicity.score"))
    assert low < score < high


def test_tokenize_words_splits_on_non_alphanumeric_characters():
    text = "It's 9 o’clock… ¿Qué?\tÜBER_all"
    data, words = tokenize_words(pa.array([text]))
    actual = [
        data.values[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == re.findall(r"[^\W_]+", text.lower())
