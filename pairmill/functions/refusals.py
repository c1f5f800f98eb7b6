"""Detect refusals in teacher responses."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column

from pairmill.functions.text import null_to_empty

# Patterns are case-insensitive and match anywhere in the text, regardless of word boundaries.
REFUSAL_PATTERNS = (
    r"i('m| am) (sorry|unable|not able)",
    r"as an ai( language model)?",
    r"i can'?t (assist|help) with that",
    r"i (won'?t|cannot) (generate|provide|create)",
)

# Every refusal above matches this prefilter at its second or third character. Evaluating the full
# patterns only at prefilter matches is about four times faster than trying every position.
_PREFILTER_PATTERN = "[ '][aAcCmMwW]"


def refusal_regex(pattern: str) -> str:
    """Wrap a refusal pattern in a case-insensitive regex group."""
    return f"(?iu:{pattern})"


def opens_with_cue(pattern: str) -> bool:
    """Check whether the literal prefix, with each alternative of a group directly after it, matches the prefilter."""
    prefix, alternatives = re.match(
        r"([a-z' ]*)(?![?*{])(?:\(([^()]*)\)(?![?*{]))?", pattern
    ).groups("")
    return all(
        re.match(f"[a-z]{{1,2}}{_PREFILTER_PATTERN}", prefix + alt)
        for alt in alternatives.split("|")
    )


def is_refusal(
    text: Column | str, patterns: Sequence[str] = REFUSAL_PATTERNS
) -> Column:
    """Check whether the text matches any of the patterns; false for null text."""
    any_pattern = refusal_regex("|".join(patterns))
    if not all(map(opens_with_cue, patterns)):
        return null_to_empty(text).rlike(any_pattern)
    return null_to_empty(text).rlike(
        f"{_PREFILTER_PATTERN}(?<=(?={any_pattern}).{{3,4}})"
    )
