"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower().decode()


def to_contiguous_spans(positions):
    """Merge consecutive positions into sorted, maximal half-open spans."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def shingles(text, size=5):
    tokens = words(lowered(text))
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def links(sets, threshold_pct=75):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlapping = ((a, b) for a, b in pairs if sets[a] & sets[b])
    return {
        (a, b)
        for a, b in overlapping
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def repeated_spans(texts, window):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[i : i + window]
        for text in encoded.values()
        for i in range(len(text) - window + 1)
    )

    def find_spans(text):
        starts = to_contiguous_spans(
            i for i in range(len(text) - window + 1) if counts[text[i : i + window]] > 1
        )
        return to_contiguous_spans(
            {
                offset
                for first, end in starts
                for offset in range(first, end - 1 + window)
            }
        )

    return {doc_id: find_spans(text) for doc_id, text in encoded.items()}


def maximal_repeats(texts, min_length):
    """Return ``(length, occurrences)`` per maximal repeat, extending equal windows bytewise while any two match."""
    encoded = [(text or "").encode() for text in texts]
    windows = defaultdict(list)
    repeats = []
    for doc_id, text in enumerate(encoded):
        for start in range(len(text) - min_length + 1):
            windows[text[start : start + min_length]].append((doc_id, start))

    def group_by_byte(occurrences, offset):
        groups = defaultdict(list)
        for doc_id, start in occurrences:
            in_bounds = 0 <= start + offset < len(encoded[doc_id])
            groups[
                encoded[doc_id][start + offset] if in_bounds else (doc_id, start)
            ].append((doc_id, start))
        return list(groups.values())

    stack = [(min_length, occurrences) for occurrences in windows.values()]
    while stack:
        length, occurrences = stack.pop()
        if len(occurrences) > 1 and len(group_by_byte(occurrences, -1)) > 1:
            groups = group_by_byte(occurrences, length)
            repeats += [(length, occurrences)] * (len(groups) > 1)
            stack += [(length + 1, group) for group in groups]
    return sorted(repeats)


def contamination(text, benchmark_items, window=13):
    """Return the word count, the contaminated word spans, and the ids of the matching benchmark items."""

    def tokenize_words(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(raw_text))

    tokens = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        item_tokens = tokenize_words(item_text)
        size = min(window, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + size]) for i in range(len(item_tokens) - size + 1)
        }
        for start in (
            range(len(tokens) - size + 1) if size and item_id is not None else ()
        ):
            if tuple(tokens[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(tokens), to_contiguous_spans(matched_positions), sorted(matched_ids)


def text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def best_fit_loads(lengths, capacity):
    """Return the sorted bin loads from best-fit decreasing bin packing, placing one item at a time."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)
