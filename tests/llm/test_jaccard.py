"""Test the prefix-filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pairmill.llm import census
from pairmill.llm.arrays import Ragged
from pairmill.llm.census import with_corpus_counts
from pairmill.llm.components import connected_components
from pairmill.llm.jaccard import (
    PrefixJoin,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from pairmill.llm.overlaps import SortedSets
from pairmill.llm.words import tokenize, ngram_hashes
from pairmill.session import create_local_df
from tests.llm import by_hand
from tests.llm.corpus import (
    documents,
    make_documents_df,
    mutate_text,
    make_edge_case_texts,
    make_sentence,
)
from tests.support import collect_tuples


def make_overlapping_texts():
    """Generate near-threshold variants, a chain of edits, duplicates, truncated texts, and texts sharing a line."""
    rng = random.Random(1)
    base_text = make_sentence(rng, 80)
    shared_line = make_sentence(rng, 12)
    chain = [make_sentence(rng, 70)]
    for _ in range(30):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = (
        [mutate_text(rng, base_text, rng.randint(0, 4)) for _ in range(90)]
        + chain
        + [chain[3].upper()] * 5
    )
    texts += [" ".join(base_text.split()[:count]) for count in range(40, 80, 3)]
    texts += [
        f"{shared_line}\n{make_sentence(rng, rng.randint(0, 9))}" for _ in range(60)
    ] + make_edge_case_texts()
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 40))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(
            3,
            50,
            postings_per_tile=4,
            block_bytes=9000,
            links_per_task=40,
            rows_per_lane=3,
        ),
    ],
)
def test_groups_match_connected_components_of_similar_pairs(spark, similarity):
    texts = make_overlapping_texts()
    sets = {
        doc_id: by_hand.shingles(text, similarity.words)
        for doc_id, text in enumerate(texts, -9)
    }
    expected = by_hand.components(sets, by_hand.links(sets, similarity.percent))
    assert (
        50 < len(set(expected.values())) < len(texts) - 100 or similarity.percent == 50
    )
    result_df = near_duplicate_groups(documents(spark, texts, -9), similarity)
    assert collect_tuples(result_df) == [
        (doc_id, len(sets[doc_id]), expected[doc_id]) for doc_id in sorted(sets)
    ]


@pytest.mark.usefixtures("without_broadcast")
def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = make_overlapping_texts()
    sets = dict(enumerate(map(by_hand.shingles, texts)))
    canonical_ids = {
        doc_id: (
            min(other_id for other_id in sets if sets[other_id] == sets[doc_id])
            if sets[doc_id]
            else doc_id
        )
        for doc_id in sets
    }
    expected_pairs = by_hand.links(
        {doc_id: sets[doc_id] for doc_id in canonical_ids.values()}
    )
    result = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(postings_per_tile=7, rows_per_lane=4)
    )
    assert collect_tuples(result.members) == [
        (doc_id, len(sets[doc_id]), canonical_ids[doc_id]) for doc_id in sets
    ]
    assert collect_tuples(result.links) == sorted(
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in expected_pairs
    )


def test_connects_large_near_duplicate_group_without_comparing_all_pairs(spark):
    rng = random.Random(2)
    base_text = make_sentence(rng, 150)
    join = PrefixJoin(
        documents(spark, [mutate_text(rng, base_text, 2) for _ in range(600)]),
        SimilarityConfig(),
    )
    first_pass_df = join.verified(join.candidates_with_leaders())
    components_df = connected_components(first_pass_df.where("overlap IS NOT NULL"))
    assert components_df.select("component").distinct().count() == 1
    assert (
        first_pass_df.count() + join.candidates_between(components_df).count()
        < 10 * 600
    )


def make_templated_pages(n_pages, n_choices):
    """Generate pages from a 200-word template, drawing every tenth word from ``n_choices`` values."""
    rng = random.Random(5)
    return [
        " ".join(
            f"v{rng.randrange(n_choices)}" if position % 10 == 5 else f"w{position}"
            for position in range(200)
        )
        for _ in range(n_pages)
    ]


def test_prunes_templated_page_pairs_before_verification(spark):
    join = PrefixJoin(
        documents(spark, make_templated_pages(400, 4)), SimilarityConfig()
    )
    assert join.candidates_between().count() < 400


def test_shuffles_each_set_once_per_tile_for_near_threshold_pages(spark):
    texts = make_templated_pages(500, 2)
    sets = dict(enumerate(map(by_hand.shingles, texts)))
    join = PrefixJoin(documents(spark, texts), SimilarityConfig())
    verified_df = join.verified(candidates_df := join.candidates_between())
    assert (
        collect_tuples(verified_df.where("overlap IS NOT NULL"), "a", "b")
        == sorted(by_hand.links(sets))
        != []
    )
    assert (
        join.sets_by_tile(candidates_df).count()
        < verified_df.count()
        == candidates_df.count()
    )


def test_deduplication_handles_edge_case_rows_and_exact_threshold(spark):
    """Rows 1 and 2 share three of four shingles, exactly meeting the threshold; row 3 falls below it."""
    texts = "a b c d e f g h", "A b c d e f g", "a b c d e f x"
    rows = [
        *enumerate(texts, 1),
        (4, "same"),
        (4, "same"),
        (4, "other"),
        (5, "Same"),
        (6, None),
        (7, None),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "same"), (None, "same")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, "same"),
        (None, "same"),
        rows[0],
        rows[2],
        (4, "same"),
        (6, None),
        (7, None),
    ]
    assert collect_tuples(deduplicated_df, "doc_id", "text") == expected


def test_suffix_filter_never_overestimates_hamming_distance():
    rng = random.Random(3)
    python_sets = [set(rng.sample(range(40), rng.randint(0, 30))) for _ in range(4000)]
    sets, (left, right) = (
        SortedSets(Ragged.from_list(pa.array(map(sorted, python_sets)))),
        np.arange(4000).reshape(-1, 2).T,
    )
    actual = sets.hamming_bounds(left, sets.whole(left), sets.whole(right))
    pairs = list(zip(python_sets[::2], python_sets[1::2]))
    bounds = [
        (bound, abs(len(x) - len(y)), len(x ^ y))
        for bound, (x, y) in zip(actual, pairs)
    ]
    assert sets.overlaps(left, right).tolist() == [len(x & y) for x, y in pairs]
    assert all(
        length_bound <= bound <= distance for bound, length_bound, distance in bounds
    )
    assert sum(bound > length_bound for bound, length_bound, _ in bounds) > 500


def test_graph_contraction_handles_long_path_and_high_degree_node(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(2000, i) for i in range(1000, 1300)]
        + [(5000, -5000)]
    )
    result_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task=100
    )
    assert dict(result_df.collect()) == by_hand.components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(
    "direct_buckets", [census.MOST_DIRECT_BUCKETS, 0], ids=["direct", "relayed"]
)
def test_corpus_counts_match_exact_frequencies(spark, monkeypatch, direct_buckets):
    monkeypatch.setattr(census, "MOST_DIRECT_BUCKETS", direct_buckets)
    rng = random.Random(4)
    texts = [f"everywhere {make_sentence(rng, 30)}" for _ in range(200)] + [""] * 3

    def hash_words(block):
        return ngram_hashes(tokenize(block.texts).hashes, 1)

    def sum_frequencies(block, lookup_counts):
        word_hashes = hash_words(block)
        return pa.table(
            {
                "doc_id": block.ids,
                "total": word_hashes.sums(lookup_counts(word_hashes.values)).astype(
                    np.int64
                ),
            }
        )

    result_df = with_corpus_counts(
        documents(spark, texts),
        lambda block: hash_words(block).values,
        sum_frequencies,
        "doc_id long, total long",
        1000,
    )
    counts = Counter(" ".join(texts).split())
    assert collect_tuples(result_df) == [
        (doc_id, sum(map(counts.get, text.split())))
        for doc_id, text in enumerate(texts)
    ]
