"""Prepare a pre-training corpus: score, deduplicate, decontaminate, shard, tokenize and pack documents.

Operators take a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Extra columns do not affect them,
regardless of name. Nothing else in the library imports this subpackage.
"""
