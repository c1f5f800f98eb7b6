"""Strict JSON parsing that distinguishes strings from other types and keeps the last value of a duplicate key.

By default ``from_json`` accepts trailing text and treats ``1`` and ``"1"`` alike, while the variant parser
rejects duplicate keys. In this module a *value* is JSON text with every string prefixed by a marker; a
standalone string is the marker followed by its decoded content. Missing values and JSON nulls map to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    regexp_substr,
    startswith,
    substr,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARKER = "_"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'


def parse(text: Column | str) -> Column:
    """Parse the text into a value; return null unless it is exactly one standard JSON value."""
    # The parser stops after the first value. To detect trailing content, wrap the text in an array with
    # its own digest as a sentinel, which is the second element only if nothing else follows the value.
    sentinel = md5(text)
    marked = regexp_replace(text, _STRING_LITERAL, f'"{_MARKER}$1')
    elements = from_json(
        concat(lit("["), marked, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(parsed: Column) -> Column:
        return when(
            F.slice(parsed, 2, 2) == array(sentinel), coalesce(parsed[0], lit("null"))
        )

    # Bind the array to a lambda argument so it is parsed only once, however often it is referenced.
    return transform(array(elements), extract_if_valid)[0]


def get_field(value: Column | str, key: str) -> Column:
    """Return the value for ``key``, or null if ``value`` is not an object containing that key."""
    return from_json(value, f"`{_MARKER}{key}` string", _STRICT_JSON_OPTIONS)[
        _MARKER + key
    ]


def first_element(value: Column | str) -> Column:
    """Return the first element of an array, or null for any other type."""
    return get(from_json(value, "array<string>", _STRICT_JSON_OPTIONS), 0)


def is_object(value: Column | str) -> Column:
    """Check whether the value is a JSON object; never returns null."""
    return startswith(value, lit("{")).eqNullSafe(True)


def string_value(value: Column | str) -> Column:
    """Return the decoded content of a string, or null for any other type."""
    return substr(regexp_substr(value, lit(f"(?s)^{_MARKER}.*")), lit(2))
