"""Tests for the built-in jobs and the corpus pipeline on the provided tables."""

import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from pairmill.llm import queries, queries_sql
from pairmill.llm.decontamination import with_contamination
from pairmill.llm.documents import read_corpus_table
from pairmill.llm.jaccard import near_duplicate_groups
from pairmill.llm.repeats import repeated_spans
from pairmill.llm.staging import staged
from pairmill.sources.tables import table_path
from tests.llm import by_hand
from tests.llm.corpus import corpus_table, make_documents_df, make_edge_case_texts
from tests.support import to_multiset, group_rows, collect_tuples


@pytest.fixture(scope="module")
def texts(usual_tables):
    return {
        row["doc_id"]: row["text"] for row in corpus_table(usual_tables, "documents")
    }


@pytest.fixture(scope="module")
def quality(usual_tables):
    return {
        row["doc_id"]: row["quality"] for row in corpus_table(usual_tables, "labels")
    }


@pytest.fixture(scope="module")
def toxic(usual_tables):
    return {
        row["doc_id"] for row in corpus_table(usual_tables, "labels") if row["toxic"]
    }


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.execute(f"create view {name} as from '{table_path(data_dir, name)}'")
        result = conn.sql(sql)
        return result.columns, to_multiset(result.fetchall())


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.embedding_clusters,
    ],
)
def test_job_matches_reference_sql(spark, usual_tables, job):
    result_df = job(spark, usual_tables)
    assert (result_df.columns, to_multiset(result_df.collect())) == run_corpus_sql(
        usual_tables, getattr(queries_sql, job.__name__.upper())
    )


def test_whitened_embeddings_match_scaled_principal_components(spark, usual_tables):
    rows = collect_tuples(queries.whitened_embeddings(spark, usual_tables))
    deviations = run_corpus_sql(usual_tables, queries_sql.EMBEDDING_DEVIATIONS)[1]
    assert (
        to_multiset((vec_id, n, deviation) for vec_id, _, n, deviation, *_ in rows[::4])
        == deviations
    )
    vectors = [
        row["embedding"]
        for row in sorted(
            corpus_table(usual_tables, "embeddings"), key=lambda r: r["vec_id"]
        )
    ]
    x = np.floor(256 * np.array(vectors))
    u, singular_values, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    _, components, _, _, whitened, explained, errors = np.array(rows).T.reshape(
        7, -1, 4
    )
    assert np.allclose(
        whitened * np.sign(whitened[0] * u[0, :4]),
        u[:, :4] * len(x) ** 0.5,
        rtol=0,
        atol=1e-10,
    )
    assert np.allclose(
        explained, singular_values[:4] ** 2 / (singular_values**2).sum(), rtol=1e-12
    )
    assert (components == [1, 2, 3, 4]).all() and errors.max() < 1e-12


def test_predicts_toxicity_for_held_out_documents(spark, usual_tables, tmp_path):
    data_dir = str(Path(usual_tables).with_name("sf0.1"))
    labels = corpus_table(data_dir, "labels")
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels), table_path(str(tmp_path), "labels")
    )
    Path(table_path(str(tmp_path), "documents")).symlink_to(
        table_path(data_dir, "documents")
    )
    predictions = dict(
        collect_tuples(
            queries.toxicity_scores(spark, str(tmp_path)).where("held_out"),
            "doc_id",
            "predicted",
        )
    )
    held_out = [
        (row["toxic"], predictions[row["doc_id"]])
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    assert np.mean([predicted for is_toxic, predicted in held_out if is_toxic]) > 0.9
    assert (
        np.mean([predicted for is_toxic, predicted in held_out if not is_toxic]) < 0.005
    )


def test_repeat_removal_matches_brute_force(spark, usual_tables, texts):
    expected = []
    for doc_id, spans in sorted(by_hand.repeated_spans(texts, 200).items()):
        data, boundaries = texts[doc_id].encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        retained = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert collect_tuples(queries.repeat_removal(spark, usual_tables)) == expected


def test_repeat_groups_contain_identical_substrings_and_cover_all_repeats(
    spark, usual_tables, texts
):
    rows = queries.maximal_repeat_groups(spark, usual_tables).collect()
    position_by_rank = {row.rank: (row.doc_id, row.start) for row in rows}
    covered = {doc_id: set() for doc_id in texts}
    for group in (row for row in rows if row.group_id):
        occurrences = [
            position_by_rank[group.rank + i] for i in range(group.n_occurrences)
        ]
        assert (
            len(
                {
                    texts[doc_id].encode()[start : start + group.length]
                    for doc_id, start in occurrences
                }
            )
            == 1
        )
        for doc_id, start in occurrences:
            covered[doc_id].update(range(start, start + group.length))
    assert {
        doc_id: by_hand.to_contiguous_spans(offsets)
        for doc_id, offsets in covered.items()
    } == by_hand.repeated_spans(texts, 200)


def test_token_checksums_match_tokenizer(spark, usual_tables, texts, ids_of):
    token_ids = {doc_id: ids_of(texts[doc_id]) for doc_id in sorted(texts)}
    starts = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids) + 1, checksum([*ids, 2]))
        for (doc_id, ids), start in zip(token_ids.items(), starts)
    ]
    assert collect_tuples(queries.token_file_index(spark, usual_tables)) == expected

    pieces = queries.packed_pieces(spark, usual_tables).collect()
    assert all(
        p.ids_crc32 == checksum([*token_ids[p.doc_id], 0][p.start : p.start + p.length])
        for p in pieces
    )
    total_tokens = sum(row[2] for row in expected)
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(group_rows(pieces, "sequence_id")) < 1.02 * total_tokens / 2048


def test_shard_files_contain_all_documents(spark, usual_tables, texts):
    actual = collect_tuples(
        queries.balanced_shards(spark, usual_tables), "doc_id", "size", "text_crc32"
    )
    assert actual == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]


def test_license_scan_detects_all_notices(spark, usual_tables, texts):
    detected_ids = {
        row.doc_id
        for row in queries.license_scan(spark, usual_tables).collect()
        if row.notices
    }
    assert (
        detected_ids
        == {
            doc_id
            for doc_id, text in texts.items()
            if "icense" in text or "rights reserved" in text
        }
        != set()
    )


def test_predicts_quality_for_held_out_documents(spark, usual_tables, texts, quality):
    scores = queries.quality_scores(spark, usual_tables).collect()
    assert sorted((row.doc_id, row.held_out) for row in scores) == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(texts)
    ]
    assert (
        np.mean(
            [
                r.predicted == quality[r.doc_id]
                for r in scores
                if r.held_out and r.doc_id in quality
            ]
        )
        > 0.95
    )
    rule_results = queries.rule_verdicts(spark, usual_tables).collect()
    assert all(
        row[1:6] == by_hand.text_statistics(texts[row.doc_id]) for row in rule_results
    )
    held_out = [
        row
        for row in rule_results
        if is_held_out(row.doc_id) and row.doc_id in quality and not row.base_failed
    ]
    assert np.mean([row.kept == quality[row.doc_id] for row in held_out]) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, usual_tables, tmp_path):
    for name, column, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "quality", 0),
    ):
        table = pq.read_table(table_path(usual_tables, name))
        rows = [
            row | {column: wrong_label} if is_held_out(row["doc_id"]) else row
            for row in table.to_pylist()
        ]
        pq.write_table(
            table.from_pylist(rows, table.schema), table_path(str(tmp_path), name)
        )
    assert collect_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_tuples(queries.quality_scores(spark, usual_tables))
    languages = {
        row["doc_id"]: row["lang"] for row in corpus_table(usual_tables, "documents")
    }
    predictions = queries.languages(spark, str(tmp_path)).where("held_out").collect()
    assert (
        np.mean([row.lang_pred == languages[row.doc_id] for row in predictions]) > 0.97
    )


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, usual_tables, quality, toxic, ids_of
):
    edge_cases_df = make_documents_df(
        spark, [*enumerate(make_edge_case_texts(), -50), (-49, ""), (None, None)]
    )
    docs_df = queries.read_documents(spark, usual_tables).unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], usual_tables), name))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    non_null_id_dfs = (
        df.where("doc_id IS NOT NULL").select("doc_id", "text")
        for df in stage_dfs[1:-1]
    )
    filtered, deduplicated, without_repeats, decontaminated = (
        dict(df.collect()) for df in non_null_id_dfs
    )

    assert (
        np.mean(
            [
                (doc_id in filtered) == (label == 1 and doc_id not in toxic)
                for doc_id, label in quality.items()
            ]
        )
        > 0.98
    )
    shingle_sets = {doc_id: by_hand.shingles(text) for doc_id, text in filtered.items()}
    assert (
        set(deduplicated)
        == set(by_hand.components(shingle_sets, by_hand.links(shingle_sets)).values())
        != set(filtered)
    )
    spans = by_hand.repeated_spans(deduplicated, 200)
    assert {
        doc_id
        for doc_id in deduplicated
        if doc_id not in without_repeats
        or without_repeats[doc_id] != deduplicated[doc_id]
    } == {doc_id for doc_id in spans if spans[doc_id]}
    assert any(spans.values()) and not any(
        by_hand.repeated_spans(without_repeats, 200).values()
    )
    benchmark_items = [
        (row["item_id"], row["text"]) for row in corpus_table(usual_tables, "benchmark")
    ]
    for doc_id in set(without_repeats) - set(decontaminated):
        n_words, hits, _ = by_hand.contamination(
            without_repeats[doc_id], benchmark_items
        )
        assert 20 * sum(end - start for start, end in hits) >= n_words > 0
    assert decontaminated.keys() < without_repeats.keys()
    for doc_id in (
        doc_id
        for doc_id in decontaminated
        if decontaminated[doc_id] != without_repeats[doc_id]
    ):
        assert (
            by_hand.contamination(without_repeats[doc_id], benchmark_items)[1]
            and not by_hand.contamination(decontaminated[doc_id], benchmark_items)[1]
        )
    contamination_df = with_contamination(
        stage_dfs[-2], read_corpus_table(spark, usual_tables, "benchmark"), "found"
    )
    assert contamination_df.where("found.n_hit > 0").isEmpty()
    token_counts = dict(
        stage_dfs[-1]
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.sum("length"))
        .collect()
    )
    assert token_counts == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text in decontaminated.items()
    }


def test_toxic_label_overrides_quality_but_null_does_not(spark, tmp_path):
    doc_ids = [doc_id for doc_id in range(20) if not is_held_out(doc_id)][:6]
    labels = {
        "doc_id": doc_ids,
        "quality": [1, 1, 1, 0, None, None],
        "toxic": [0, 1, None, 0, 1, 0],
    }
    pq.write_table(pa.table(labels), table_path(str(tmp_path), "labels"))
    assert collect_tuples(queries.fitness_labels(spark, str(tmp_path))) == list(
        zip(doc_ids, [1, 0, 1, 0, 0, None])
    )


def test_first_stage_drops_held_out_toxic_documents_and_keeps_clean_ones(
    spark, usual_tables
):
    data_dir = str(Path(usual_tables).with_name("sf0.1"))
    filtered_df = corpus_pipeline.keep_good(
        spark, queries.read_documents(spark, data_dir), data_dir
    )
    retained_ids = {row.doc_id for row in filtered_df.select("doc_id").collect()}
    held_out = [
        row
        for row in corpus_table(data_dir, "labels")
        if is_held_out(row["doc_id"]) and row["quality"]
    ]
    assert (
        np.mean([row["doc_id"] not in retained_ids for row in held_out if row["toxic"]])
        > 0.85
    )
    assert (
        np.mean([row["doc_id"] in retained_ids for row in held_out if not row["toxic"]])
        > 0.99
    )


def test_task_retries_do_not_change_results(spark, texts):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    docs_df = (
        make_documents_df(spark, list(texts.items()))
        .select("doc_id", "text")
        .coalesce(2)
    )
    for transform in (near_duplicate_groups, repeated_spans):
        assert collect_tuples(
            transform(docs_df.mapInArrow(fail_first_attempt, docs_df.schema))
        ) == collect_tuples(transform(docs_df))


@pytest.mark.parametrize(
    "job",
    [
        *(corpus_pipeline.run, queries.rule_verdicts, queries.languages),
        *(
            queries.whitened_embeddings,
            queries.toxicity_scores,
            queries.embedding_clusters,
        ),
    ],
)
def test_empty_tables_return_no_rows(spark, usual_tables, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_table(table_path(usual_tables, name))[:0],
            table_path(str(tmp_path), name),
        )
    assert job(spark, str(tmp_path)).collect() == []
