"""Tests that reloaded models match the fitted ones on new rows, including streams. The insult is a made-up word."""

import random

import numpy as np
import pytest

from pairmill.llm.clustering import assign_clusters, cluster_embeddings
from pairmill.llm.quantized import quantize_embeddings
from pairmill.llm.saved_models import load_model, save_model
from pairmill.llm.toxicity import fit_toxicity_model, with_toxicity
from pairmill.llm.whitening import fit_whitening
from pairmill.session import create_local_df
from tests.llm.corpus import EDGE_CASE_VECTORS, documents, embeddings, make_sentence
from tests.support import collect_tuples


def save_and_reload(spark, model, model_dir):
    save_model(spark, model, str(model_dir / "model.json"))
    return load_model(spark, str(model_dir / "model.json"))


def run_as_stream(df, transform, work_dir):
    """Replay ``df`` as a file stream, apply ``transform`` and return the output as a batch DataFrame."""
    spark = df.sparkSession
    input_path = str(work_dir / "inbox")
    output_path = str(work_dir / "out")
    df.write.parquet(input_path)
    writer = transform(
        spark.readStream.schema(df.schema).parquet(input_path)
    ).writeStream.trigger(availableNow=True)
    writer.start(
        output_path, "parquet", checkpointLocation=str(work_dir / "progress")
    ).awaitTermination()
    return spark.read.parquet(output_path)


@pytest.fixture
def vectors(spark):
    return embeddings(
        spark,
        [
            *enumerate(np.random.default_rng(1).normal(0, 0.3, (40, 3)).tolist()),
            *EDGE_CASE_VECTORS,
        ],
    )


def test_reloaded_whitening_matches_fitted_model_on_stream(spark, vectors, tmp_path):
    whitening = fit_whitening(quantize_embeddings(vectors), 2)
    reloaded = save_and_reload(spark, whitening, tmp_path)
    assert (
        np.array_equal(reloaded.axes, whitening.axes)
        and reloaded.explained == whitening.explained
    )
    expected_df = whitening.transform(quantize_embeddings(vectors))
    result_df = run_as_stream(
        quantize_embeddings(vectors), reloaded.transform, tmp_path
    )
    columns = ("vec_id", "deviation", "whitened")
    assert collect_tuples(result_df, *columns) == [
        (*exact_values, pytest.approx(whitened))
        for *exact_values, whitened in collect_tuples(expected_df, *columns)
    ]


def test_reloaded_centroids_reproduce_cluster_assignments_on_stream(
    spark, vectors, tmp_path
):
    clustering = cluster_embeddings(vectors, 3, clusters=4, rounds=1)
    reloaded = save_and_reload(spark, clustering.centroids, tmp_path)
    result_df = run_as_stream(
        quantize_embeddings(vectors), lambda df: assign_clusters(df, reloaded), tmp_path
    )
    assert collect_tuples(result_df, "vec_id", "cluster", "distance") == collect_tuples(
        clustering.members
    )


def test_assign_clusters_preserves_extra_columns_and_drops_invalid_vectors(spark):
    rows = [([1], "old", "extra")] * 2 + [
        ([1, 2], "old", "extra"),
        ([], None, None),
        (None, None, None),
    ]
    points_df = create_local_df(
        spark, rows, "x array<long>, cluster string, note string"
    )
    assert (
        collect_tuples(
            assign_clusters(points_df, [[0], [2]]), "note", "cluster", "distance"
        )
        == [("extra", 0, 1)] * 2
    )
    assert (
        assign_clusters(points_df, []).collect()
        == assign_clusters(points_df.limit(0), [[0]]).collect()
        == []
    )


def test_reloaded_toxicity_model_matches_fitted_model_on_stream(spark, tmp_path):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        [make_sentence(rng, 30) + " grubmonk" * (i % 3 == 0) for i in range(90)]
        + [None, ""],
    )
    labels_df = create_local_df(
        spark, [(i, int(i % 3 == 0)) for i in range(75)], "doc_id long, label int"
    )
    model = fit_toxicity_model(docs_df, labels_df)
    docs_df = docs_df.select("doc_id", "text")
    reloaded = save_and_reload(spark, model, tmp_path)
    result_df = run_as_stream(docs_df, lambda df: with_toxicity(df, reloaded), tmp_path)
    assert collect_tuples(result_df) == collect_tuples(with_toxicity(docs_df, model))
    assert collect_tuples(result_df.where("toxicity.score >= 0.5"), "doc_id") == list(
        zip(range(0, 90, 3))
    )


def test_save_model_does_not_overwrite_existing_file(spark, tmp_path):
    assert save_and_reload(spark, [[1]], tmp_path) == [[1]]
    with pytest.raises(OSError):
        save_and_reload(spark, [[2]], tmp_path)
    assert load_model(spark, str(tmp_path / "model.json")) == [[1]]
