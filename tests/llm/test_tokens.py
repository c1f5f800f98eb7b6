"""Tests that token IDs in ORC files and packed sequences match the tokenizer's output."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from pairmill.errors import SettingsError
from pairmill.llm.packing import (
    CapacityTree,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
    assemble_sequences,
)
from pairmill.llm.token_files import (
    OrcLayout,
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from pairmill.llm.tokens import Encoder, tokenizer_file
from pairmill.session import create_local_df
from tests.llm import by_hand
from tests.llm.corpus import (
    documents,
    make_documents_df,
    make_edge_case_texts,
    make_sentence,
)
from tests.support import group_rows, physical_plan, collect_tuples


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(spark, name):
    rng = random.Random(10)
    fragments = [
        *"aZ  \n\t\r.,'!1é漢\0\x1c\x85\xa0 \U0001f600",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "   ",
    ]
    encoder = Encoder(spark, tokenizer_file(name), 7)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)
        ]
        ((_, ids),) = encoder.encode(pa.record_batch({"text": texts}))
        assert ids.to_list().to_pylist() == [
            [*tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts
        ]


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, ids_of):
    rows = [
        (None, "no id"),
        *enumerate(make_edge_case_texts(), -3),
        (50, "b"),
        (50, "b"),
        (50, "c"),
    ]
    shuffled = random.Random(11).sample(rows, len(rows))
    path = str(tmp_path / "ids [1]")
    write_token_files(
        make_documents_df(spark, shuffled), path, tokenizer_file(), end_id=2
    )
    expected = [[*ids_of(text), 2] for _, text in rows]
    starts = accumulate(map(len, expected), initial=0)
    actual = collect_tuples(
        with_start_offsets(read_token_files(spark, path)),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    assert actual == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(starts, rows, expected)
    ]


def test_token_files_have_stripes_and_support_predicate_pushdown(spark, tmp_path):
    rng, path = random.Random(12), tmp_path / "ids"
    docs_df = make_documents_df(
        spark, [(2 * i, make_sentence(rng, 150)) for i in range(6000)]
    )
    write_token_files(
        docs_df,
        str(path),
        tokenizer_file(),
        2,
        OrcLayout(100_000, rows_per_index_entry=1000),
    )
    files = [orc.ORCFile(file) for file in sorted(path.glob("part-*"))]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(0, 12000, 2))
    assert sum(file.nstripes for file in files) > 2 and {
        file.row_index_stride for file in files
    } == {1000}

    def count_scanned_rows(doc_id):
        lookup_df = read_token_files(spark, str(path), [doc_id])
        assert len(
            lookup_df.collect()
        ) == 1 - doc_id % 2 and f"EqualTo(doc_id,{doc_id})" in physical_plan(lookup_df)
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd-numbered ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0


def test_empty_input_produces_empty_token_files(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "ids"), tokenizer_file(), 2)
    assert (
        with_start_offsets(read_token_files(spark, str(tmp_path / "ids"))).collect()
        == []
    )


def test_capacity_tree_finds_smallest_sufficient_capacity():
    rng, tree, capacities = random.Random(13), CapacityTree(64), set()
    for _ in range(2000):
        capacity, length = rng.randint(1, 64), rng.randint(1, 64)
        capacities ^= {capacity}
        tree.mark(capacity, capacity in capacities)
        assert tree.tightest(length) == min(
            (capacity for capacity in capacities if capacity >= length), default=None
        )


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_plan_matches_reference_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 32, 100])
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=rng.randint(1, 30)), k=400
    )
    loads = Counter()
    for step in best_fit_decreasing(Counter(lengths), capacity):
        for rank in range(step.pieces):
            bin_offset, index_in_bin = divmod(rank, step.per_bin)
            assert (
                loads[step.first_bin + bin_offset]
                == step.offset + index_in_bin * step.length
            )
            loads[step.first_bin + bin_offset] += step.length
    assert sorted(loads.values()) == by_hand.best_fit_loads(lengths, capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(14)
    assert (
        len(
            best_fit_decreasing(
                {n: rng.randrange(10**10) for n in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


def test_sequences_contain_every_token_exactly_once(spark, ids_of):
    rng, capacity = random.Random(15), 64
    texts = [
        *make_edge_case_texts()[:10],
        " a" * 63,
        " a" * 64,
        " a" * 127,
        make_sentence(rng, 3000),
        *["same length"] * 300,
    ]
    rows = [
        *enumerate(
            texts + [make_sentence(rng, rng.randint(1, 40)) for _ in range(200)]
        ),
        (None, "x"),
        (3, "one"),
    ]
    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), tokenizer_file(), capacity),
        capacity,
    )
    pieces, expected = packed_df.collect(), Counter()
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            expected[
                doc_id,
                piece_index,
                max(end - capacity, 0),
                *ids[max(end - capacity, 0) : end],
            ] += 1
    assert (
        Counter(
            (p.doc_id, p.piece, p.start, *np.frombuffer(p.ids, "<u4").tolist())
            for p in pieces
        )
        == expected
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    pieces_by_sequence = group_rows(pieces, "sequence_id")
    assert sorted(sequences) == list(range(len(pieces_by_sequence)))
    assert all(
        sequences[p.sequence_id].ids[4 * p.offset :].startswith(p.ids) for p in pieces
    )
    loads = sorted(sum(row.lengths) for row in sequences.values())
    assert loads == by_hand.best_fit_loads([piece.length for piece in pieces], capacity)


def test_packing_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(SettingsError, match="2 pieces"):
        pack_pieces(
            create_local_df(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )


def test_packing_preserves_columns_that_collide_with_internal_names(spark):
    colliding_columns = [
        "_offset",
        "_block",
        "_total",
        "_range",
        "__offset",
        "size",
        "place",
    ]
    pieces_df = spark.range(5).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "4L AS length",
        *(f"'own' AS {name}" for name in colliding_columns),
    )
    packed_df = pack_pieces(pieces_df, capacity=8)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert collect_tuples(packed_df, "sequence_id", "offset", *colliding_columns) == [
        (i // 2, i % 2 * 4, *["own"] * 7) for i in range(5)
    ]
