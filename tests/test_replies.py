"""Tests for resolving remote teacher retries and matching local teacher replies to requests, using synthetic logs."""

from pairmill.operators.replies import zip_replies, parse_responses, resolve_requests
from pairmill.session import create_local_df
from pairmill.sources.tables import SCHEMAS
from tests.support import collect_tuples

HELLO_RESPONSE = '{"choices": [{"message": {"content": "Hello"}}]}'


def _resolve_requests(spark, requests):
    """Resolve ``requests``, each a list of (status, body) attempts, using non-consecutive attempt numbers."""
    calls = [
        (request_id, 2 * i, *call)
        for request_id, attempts in enumerate(requests)
        for i, call in enumerate(attempts)
    ]
    calls_df = create_local_df(
        spark,
        calls[::-1] * 2,
        "request_id long, attempt int, http_status int, response_body string",
    )
    resolved_df = resolve_requests(parse_responses(calls_df))
    return [
        row[1:]
        for row in collect_tuples(
            resolved_df, "request_id", "attempts", "outcome", "output", "wait_seconds"
        )
    ]


def test_ignores_attempts_after_third_attempt_or_first_success(spark):
    cases = {
        (200, 500): (1, "answered", "Hello", 0),
        (429, 429, 200): (3, "answered", "Hello", 3),
        (None, 429): (2, "unfinished", "", 3),
        (429, 500, 429, 200): (3, "rate_limited", "", 6),
        (429, 429, None, 200): (3, "failed", "", 3),
    }
    assert _resolve_requests(
        spark, [[(status, HELLO_RESPONSE) for status in statuses] for statuses in cases]
    ) == list(cases.values())


def test_answered_outcome_requires_valid_json_with_message_object(spark):
    cases = {
        '{"choices": [{"message": {"content": "_\\"\\u00e9\\n"}}, 7]}': (
            "answered",
            '_"é\n',
        ),
        '{"choices": 1, "choices": [{"message": {"content": 1, "content": "last"}}]}': (
            "answered",
            "last",
        ),
        '{"choices": [{"message": {"content": ["part"]}}]}': ("answered", ""),
        '{"choices": [{"message": {}}]}': ("answered", ""),
        '{"choices": [{"message": "{}"}]}': ("failed", ""),
        '{"choices": {"message": {}}}': ("failed", ""),
        '{"choices": [[{"message": {}}]]}': ("failed", ""),
        '{"choices": []}': ("failed", ""),
        HELLO_RESPONSE + " trailing": ("failed", ""),
        HELLO_RESPONSE[:-1]: ("failed", ""),
        "": ("failed", ""),
        None: ("failed", ""),
    }
    assert [
        row[1:3] for row in _resolve_requests(spark, [[(200, body)] for body in cases])
    ] == list(cases.values())


def test_zip_replies_matches_by_position_and_empties_outputs_on_error(spark):
    requests = [{"instruction": "a", "source_seed": None}, None]
    replies = [(["x"], None), (["x", None, "z"], None), (None, None), (["x"], "")]
    batches = [
        (batch_id, 1, None, None, requests, *reply)
        for batch_id, reply in enumerate(replies)
    ]
    paired_df = zip_replies(create_local_df(spark, batches, SCHEMAS["teacher_batches"]))
    assert collect_tuples(paired_df, "batch_id", "place", "instruction", "output") == [
        (0, 1, "a", "x"),
        (1, 1, "a", "x"),
        (1, 2, "", ""),
        (3, 1, "a", ""),
        (3, 2, "", ""),
    ]
