"""Tests that the text expressions match Python string semantics, using randomly generated text."""

import random
import sys

import pytest

from pairmill.functions import text
from pairmill.functions.refusals import is_refusal
from pairmill.session import create_local_df
from tests import by_hand


def _evaluate(spark, texts, *expressions):
    return [
        tuple(row)
        for row in create_local_df(spark, [(value,) for value in texts], "t string")
        .select(*expressions)
        .collect()
    ]


def test_whitespace_matches_python_isspace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_split_strip_and_lowercase_match_python(spark):
    alphabet = [
        *text.WHITE_SPACE,
        *"\x00\x7f#aB.ẞßİ🙂か",
        "ΣΑΣ ",
        "\N{ZERO WIDTH SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
    ]
    rng = random.Random(1)
    texts = [
        "",
        *alphabet,
        *("".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(1000)),
    ]
    results = _evaluate(
        spark,
        texts,
        text.words("t"),
        text.word_count("t"),
        text.has_words("t"),
        text.strip("t"),
        text.canonical("t"),
    )
    assert results == [
        (t.split(), len(t.split()), bool(t.split()), t.strip(), t.strip().lower())
        for t in texts
    ]


def test_null_text_is_treated_as_empty(spark):
    null_result, blank_result = _evaluate(
        spark, [None, " "], text.word_count("t"), text.fingerprint("t"), is_refusal("t")
    )
    assert null_result == blank_result


@pytest.mark.parametrize(
    ("first", "second", "equal"),
    [
        (" Same Text\n", "same text", True),
        ("a b", "a  b", False),
        ("straße", "strasse", False),
        ("é", "e\N{COMBINING ACUTE ACCENT}", False),
    ],
)
def test_fingerprint_ignores_only_case_and_surrounding_whitespace(
    spark, first, second, equal
):
    first_fingerprint, second_fingerprint = _evaluate(
        spark, [first, second], text.fingerprint("t")
    )
    assert (first_fingerprint == second_fingerprint) is equal


def test_is_refusal_matches_reference_implementation(spark):
    phrases = [
        *(
            f"i{verb} {state}"
            for verb in ("'m", " am")
            for state in ("sorry", "unable", "not able")
        ),
        *(
            f"i {verb} {action} with that"
            for verb in ("can't", "cant")
            for action in ("assist", "help")
        ),
        *(
            f"i {verb} {action}"
            for verb in ("won't", "wont", "cannot")
            for action in ("generate", "provide", "create")
        ),
        "as an ai",
    ]
    confusables = {"i": "İı", "s": "ſ", "'": "’", " ": "\n\N{NO-BREAK SPACE}"}
    rng = random.Random(2)

    def mutate_phrase(phrase):
        chars = (
            rng.choice(confusables.get(c, c.upper())) if rng.random() < 0.2 else c
            for c in phrase
        )
        return (
            rng.choice(["", "H", "🙂", "i a", "so "])
            + "".join(chars)[: rng.choice([None, None, -1])]
            + rng.choice(["", "de"])
        )

    texts = phrases + [mutate_phrase(phrase) for phrase in phrases * 50]
    expected = [(by_hand.refuses(value),) for value in texts]
    assert all(match for (match,) in expected[: len(phrases)]) and (False,) in expected
    assert _evaluate(spark, texts, is_refusal("t")) == expected
