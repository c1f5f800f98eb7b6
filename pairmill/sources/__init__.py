"""Readers and writers for the project's tables, text and Parquet files, the pair store and chat JSONL."""
