"""Test the FM-index and benchmark contamination detection against a brute-force scan."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pairmill.llm.arrays import Ragged
from pairmill.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    remove_passages,
    with_contamination,
)
from pairmill.llm.fm_index import FmIndex, suffix_array
from pairmill.session import create_local_df
from tests.llm import by_hand
from tests.llm.corpus import make_documents_df, make_edge_case_texts, make_sentence
from tests.support import sort_rows, physical_plan, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "alphabet, length", [(1, 70), (2, 300), (7, 128), (300, 500), (3, 0)]
)
def test_fm_index_locates_all_occurrences(alphabet, length):
    rng = random.Random(length)
    text = rng.choices(range(1, alphabet + 1), k=length)
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(length + 1), key=lambda i: text[i:]
    )
    patterns = [text[i : i + rng.randint(1, 9)] for i in range(0, length, 5)]
    patterns += [
        rng.choices(range(alphabet + 3), k=rng.randint(1, 4)) for _ in range(60)
    ]
    actual = FmIndex(np.array(text, int), 4).locate(
        Ragged.from_list(pa.array(patterns))
    )
    expected = [
        (n, i)
        for n, pattern in enumerate(patterns)
        for i in range(length)
        if text[i : i + len(pattern)] == pattern
    ]
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(shard_bytes=3000, benchmark_bytes=700)],
)
def test_contamination_matches_brute_force_scan(spark, rule):
    rng = random.Random(9)
    long_items = [
        make_sentence(rng, count, language)
        for count in (13, 14, 30, 45)
        for language in ("en", "de")
    ]
    items = [
        *enumerate(
            [*long_items, "One", "ing, THE", "é", "", None, "?!", long_items[4]], 5
        )
    ]
    items += [(5, "line line"), items[1], (None, "tail")]
    texts = make_edge_case_texts() + [
        " ".join(long_items[0].split()[:7]),
        " ".join(long_items[0].split()[7:]),
    ]
    for item in long_items * 4:
        words = item.split()[rng.randint(0, 3) :][: rng.randint(12, 40)]
        excerpt = (
            rng.choice([" ", ", ", "\n", "_"]).join(words).encode().upper().decode()
        )
        texts.append(
            " ".join(
                rng.choice([excerpt, make_sentence(rng, rng.choice([3, 400]))])
                for _ in range(4)
            )
        )
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (20, texts[21]),
        (None, long_items[0]),
        (None, long_items[2]),
    ]

    expected = []
    for doc_id, text in rows:
        n_words, spans, matched_ids = by_hand.contamination(text, items)
        n_hit = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                n_hit > 0 and 20 * n_hit >= n_words,
                matched_ids,
                spans,
            )
        )
    assert {(row[2] > 0, row[3]) for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }
    result_df = with_contamination(
        make_documents_df(spark, rows),
        create_local_df(spark, items, ITEMS_SCHEMA),
        "spans",
        rule,
    )
    assert collect_tuples(
        result_df.select("doc_id", "spans.*").drop("byte_spans")
    ) == sort_rows(expected)


def test_drops_contaminated_documents_or_removes_passages(spark):
    filler = "wörd " * 60
    rows = [
        (1, "Né: the secret ANSWER! Done"),
        (2, f"{filler}the-secret-answer"),
        (3, "the secret"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = create_local_df(spark, [(1, "The secret answer")], ITEMS_SCHEMA)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    redacted_df = remove_passages(docs_df, benchmark_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "doc_id", "text") == rows[1:]
    assert collect_tuples(redacted_df, "doc_id", "text") == [
        (1, "Né: ! Done"),
        (2, filler),
        *rows[2:],
    ]
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_empty_benchmark_yields_no_matches(spark):
    result_df = with_contamination(
        make_documents_df(spark, [(1, "two words"), (2, None)]),
        create_local_df(spark, [], ITEMS_SCHEMA),
        "found",
    )
    assert collect_tuples(result_df, "doc_id", "found.n_words", "found.n_hit") == [
        (1, 2, 0),
        (2, 0, 0),
    ]
