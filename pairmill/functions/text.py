"""Word splitting, trimming and text normalization, following the whitespace rules of Python's ``str``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    sha2,
    size,
    split,
    unhex,
)

# Unicode's 25 White_Space characters and the four separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE = r"\p{IsWhite_Space}\x1c-\x1f"
# Whitespace other than the ASCII space. Ruling out printable ASCII first halves the cost of a scan.
_OTHER_WHITE_SPACE = f"[^ -~](?<=[{_WHITE}])"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; SQL's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_words(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; null for null text."""
    return regexp_like(text, lit(f"[^{_WHITE}]"))


def words(text: Column | str) -> Column:
    """Split the text on whitespace into an array of non-empty words."""
    return array_remove(
        split(regexp_replace(null_to_empty(text), _OTHER_WHITE_SPACE, " "), " "), ""
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return size(words(text))


def canonical(text: Column | str) -> Column:
    """Normalize text for comparing outputs: strip whitespace, lowercase, and treat null as ``''``."""
    return lower(strip(null_to_empty(text)))


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the normalized text, so deduplication avoids shuffling the text."""
    return unhex(sha2(canonical(text), 256))
