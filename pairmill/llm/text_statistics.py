"""Interpretable document-level text statistics, computed with built-in SQL functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


def _bind_once(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly or in nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_ngrams - 1)
    # Fast path for most texts: if all hashes are distinct, nothing repeats. Otherwise sort and compare the n-grams.
    n_distinct_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(*ngram_at(start))))
    )
    exact_count = _bind_once(
        _bind_once(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(n_ngrams < 2, 0)
        .when(n_distinct_hashes == n_ngrams, 0)
        .otherwise(exact_count)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for the text, all 0 if it is null or blank.

    ``n_words`` counts words separated by ASCII whitespace and ``word_chars`` their code points. ``n_symbols``
    counts ``# * $ % & | < >``, ``n_capitals`` uppercase letters and ``n_digits`` digits. ``n_lines`` counts non-blank
    lines and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts words in repeated 5-grams.
    """
    text = coalesce(text, lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_characters(text, _SYMBOL),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _bind_once(words, _count_repeated_words),
            "n_lines": size(lines),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_digits": _count_characters(text, "[0-9]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(_WORD), 0).alias("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines")
    return _bind_once(struct(words, lines), compute_counts)
