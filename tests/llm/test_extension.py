"""Test the data staged when extending repeats across fragments, and correctness at suffix range boundaries."""

import random

from pairmill.llm import extension
from pairmill.llm.fragments import RepeatSearchConfig
from tests.llm import by_hand
from tests.llm.corpus import documents, mutate_text, make_sentence
from tests.support import spark_settings


def test_intervals_span_range_partitions_without_staging_suffix_bytes(
    spark, monkeypatch
):
    rng = random.Random(11)
    staged_columns = []
    original_staged = extension.staged
    base_text = make_sentence(rng, 30)
    # Synthetic data: near duplicates, exact duplicates, and a repeated byte whose suffixes are prefixes of each other.
    texts = (
        [mutate_text(rng, base_text, 1) for _ in range(12)]
        + [base_text] * 3
        + ["\0" * 90]
    )

    def staged_spy(df, label):
        staged_columns.extend(df.columns)
        return original_staged(df, label)

    monkeypatch.setattr(extension, "staged", staged_spy)
    docs_df = documents(spark, texts)
    fragments_df = docs_df.selectExpr(
        "doc_id",
        "explode(sequence(0L, octet_length(text) - 64L)) AS start",
        "64L AS length",
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = extension.maximal_intervals(
            docs_df, fragments_df, RepeatSearchConfig(64, block_bytes=1500)
        )
    positions = {rank: tuple(position) for rank, *position in result.suffixes.collect()}
    actual = [
        (length, sorted(map(positions.get, range(first, first + n))))
        for _, length, n, first in result.groups.collect()
    ]
    assert sorted(actual) == by_hand.maximal_repeats(texts, 64) and sorted(
        positions
    ) == list(range(len(positions)))
    assert staged_columns and "key" not in staged_columns
