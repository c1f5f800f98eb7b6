"""Tests for few-shot JSONL parsing and sampling. The examples and their corrupted variants are synthetic."""

import json
import random
from collections import Counter

import pytest

from pairmill.errors import ExamplesError
from pairmill.operators import examples
from pairmill.session import create_local_df
from tests.support import assert_uniform, make_lines_df, collect_tuples

VALID_LINE = '{"instruction": "Ask", "output": "Tell"}'


def _reject_constant(name):
    raise ValueError(name)


def _expected_parse_result(line):
    try:
        document = json.loads(line.strip(), parse_constant=_reject_constant)
    except ValueError:
        return "bad_json" if line.strip() else None, None, None
    if not isinstance(document, dict) or not {"instruction", "output"} <= set(document):
        return "missing_key", None, None
    invalid_keys = [
        key
        for key in ("instruction", "output")
        if not isinstance(document[key], str) or not document[key].strip()
    ]
    return (
        (f"bad_{invalid_keys[0]}", None, None)
        if invalid_keys
        else ("valid", document["instruction"], document["output"])
    )


def test_parse_lines_matches_strict_json_parser(spark):
    values = [
        '"a"',
        '" \\n\\u00e9\\ud83d\\ude42\\/ "',
        '"\\u00a0"',
        '""',
        '"null"',
        '"{}"',
        "1",
        "1e999",
        "-0.0",
        "9" * 50,
        "true",
        "null",
        "[]",
        '["a"]',
        '{"output": "x"}',
        '{"x": {"a": 1, "a": 2}, "y": 3}',
        "NaN",
        "'a'",
        "01",
        '"\t"',
        '"\\x"',
    ]
    keys = [
        '"instruction"',
        '"output"',
        '"instruction"',
        '"output"',
        '"Output"',
        '"\\u006futput"',
        '"extra"',
    ]
    rng = random.Random(3)

    def make_random_document():
        return (
            "{"
            + ", ".join(
                f"{rng.choice(keys)}: {rng.choice(values[: rng.choice([2, 16, 21])])}"
                for _ in range(rng.randrange(5))
            )
            + "}"
        )

    def corrupt_line(line):
        offset = rng.choice([0, len(line), rng.randrange(len(line))])
        return (
            line[:offset]
            + rng.choice(
                [
                    "",
                    ",",
                    "]",
                    "}",
                    "[",
                    '"',
                    " x",
                    "//",
                    "/**/",
                    ",1",
                    VALID_LINE,
                    "\x1c",
                ]
            )
            + line[offset + rng.randrange(2) :]
        )

    lines = [
        VALID_LINE,
        "",
        " ",
        *values,
        f"[{VALID_LINE}]",
        f"{VALID_LINE}] tail",
        *(make_random_document() for _ in range(1500)),
        *(corrupt_line(make_random_document()) for _ in range(1000)),
    ]
    parsed_rows = collect_tuples(
        examples.parse_lines(make_lines_df(spark, {"f": lines})),
        "line_no",
        "verdict",
        "instruction",
        "output",
    )
    assert len({row[1] for row in parsed_rows}) == 6
    assert [
        (line, row[1:])
        for line, row in zip(lines, parsed_rows, strict=True)
        if row[1:] != _expected_parse_result(line)
    ] == []


def test_separates_valid_and_invalid_lines(spark):
    parsed_df = examples.parse_lines(
        make_lines_df(spark, {"f": [VALID_LINE, "", "{}", VALID_LINE]})
    )
    assert collect_tuples(
        examples.filter_valid_examples(parsed_df), "line_no", "output"
    ) == [(1, "Tell"), (4, "Tell")]
    assert collect_tuples(
        examples.filter_invalid_lines(parsed_df), "file_path", "line_no", "verdict"
    ) == [("f", 3, "missing_key")]


@pytest.mark.parametrize(
    ("path", "complaint"),
    [
        ("bad.jsonl", "bad.jsonl is invalid: bad_json on line 3"),
        ("blank.jsonl", "blank.jsonl is empty"),
        ("gone.jsonl", "gone.jsonl is missing"),
    ],
)
def test_load_validated_examples_reports_file_and_first_error(spark, path, complaint):
    lines_df = make_lines_df(
        spark, {"bad.jsonl": [VALID_LINE, "", "{", "{}"], "blank.jsonl": [" "]}
    )
    with pytest.raises(ExamplesError, match=complaint):
        examples.load_validated_examples(lines_df, path)


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    examples_df = examples.filter_valid_examples(
        examples.parse_lines(
            make_lines_df(spark, {str(i): [VALID_LINE] * 6 for i in range(300)})
        )
    )
    experiments_df = create_local_df(
        spark,
        [(i, str(i), 2) for i in range(300)],
        "experiment_id long, examples_file string, max_examples int",
    )
    sampled_rows = collect_tuples(
        examples.sample_examples(examples_df, experiments_df, 2),
        "experiment_id",
        "example_no",
        "line_id",
    )
    assert_uniform(
        Counter((example_no, line_id % 6) for _, example_no, line_id in sampled_rows),
        12,
    )
    assert (
        collect_tuples(
            examples.sample_examples(examples_df.repartition(7), experiments_df, 5000),
            "experiment_id",
            "example_no",
            "line_id",
        )
        == sampled_rows
    )
