"""Unoptimized Python reference implementations of the library's rules, used to verify the Spark jobs."""

import re

import numpy as np

from pairmill.functions.refusals import REFUSAL_PATTERNS


def key(text):
    return (text or "").strip().lower()


def refuses(text):
    return bool(re.search("|".join(REFUSAL_PATTERNS), text or "", re.IGNORECASE))


def verdict(instruction, output):
    n_instruction_words = len(instruction.split())
    n_output_words = len((output or "").split())
    rejection_checks = {
        "empty": n_output_words == 0,
        "short_output": n_output_words < 40,
        "long_output": n_output_words > 600,
        "short_instruction": n_instruction_words < 2,
        "long_instruction": n_instruction_words > 200,
        "refusal": refuses(output),
    }
    return next(
        (reason for reason, applies in rejection_checks.items() if applies), "kept"
    )


def expected_batch_outcomes(pairs):
    """Return ``stored``, ``duplicate`` or the rejection reason for each instruction/output pair in a batch."""
    statuses = [verdict(*pair) for pair in pairs]
    dedup_keys = [
        key(output) if status == "kept" else None
        for (_, output), status in zip(pairs, statuses)
    ]
    return [
        (
            status
            if status != "kept"
            else "stored" if dedup_keys.index(dedup_keys[i]) == i else "duplicate"
        )
        for i, status in enumerate(statuses)
    ]


def usable(vector, dimensions=64):
    values = np.array(vector or [], dtype=float)
    return len(values) == dimensions and bool(
        np.isfinite(values).all() and values.any()
    )


def expected_similar_pairs(vectors, threshold=0.92):
    """Return ``{(lower id, higher id): cosine similarity}`` for all pairs in ``{id: vector}`` above the threshold."""
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids], dtype=np.float32).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    cosine = matrix @ matrix.T / np.outer(norms, norms)
    return {
        (ids[i], ids[j]): float(cosine[i, j])
        for i, j in zip(*np.nonzero(np.triu(cosine > threshold, 1)))
    }


def near_duplicates(vectors, threshold=0.92):
    """Return ``{id: duplicate_of}`` from greedy deduplication in id order."""
    duplicate_of = {}
    for lower_id, higher_id in sorted(expected_similar_pairs(vectors, threshold)):
        if lower_id not in duplicate_of:
            duplicate_of.setdefault(higher_id, lower_id)
    return duplicate_of
