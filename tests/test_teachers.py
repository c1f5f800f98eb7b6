"""Tests for teacher batch inference and the remote client, using synthetic chat turns and a dummy API key."""

import json
from unittest.mock import MagicMock
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import lit
from pairmill.settings import Experiment
from pairmill.teachers.chat_api import http_post
from tests.support import collect_tuples

REMOTE_EXPERIMENT = Experiment(
    teacher_model="big",
    base_url="https://teacher.invalid/v1/",
    api_key="made-up",
    extra_body={"top_k": 3},
)


def _make_requests(spark, count=20):
    requests_df = spark.range(count).selectExpr(
        "1 as experiment_id",
        "id div 4 as batch_no",
        "id as request_no",
        "string(id) as instruction",
    )
    return requests_df.withColumn("teacher_model", lit("big")).repartition(5)


def _outputs(answers_df):
    return [output for _, output in collect_tuples(answers_df, "request_no", "output")]


def test_http_post_returns_status_and_body_on_success_error_and_timeout(monkeypatch):
    response = MagicMock(
        **{"__enter__.return_value": MagicMock(status=200, read=lambda: b"{}")}
    )
    urlopen = MagicMock(
        side_effect=[
            response,
            HTTPError(REMOTE_EXPERIMENT.base_url, 429, "Slow down", None, None),
            TimeoutError(),
        ]
    )
    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    assert [http_post(REMOTE_EXPERIMENT.base_url, {}, b"body") for _ in range(3)] == [
        (200, b"{}"),
        (429, b""),
        (None, b""),
    ]
    assert urlopen.call_args.args[
        0
    ].get_method() == "POST" and urlopen.call_args.kwargs == {"timeout": 60}
