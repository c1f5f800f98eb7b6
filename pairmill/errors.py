"""Exceptions raised for invalid job input or settings."""


class PairmillError(Exception):
    """Base class for errors that the user can fix."""


class SettingsError(PairmillError, ValueError):
    """An experiment or Spark session setting is invalid."""


class NoSeedsError(PairmillError):
    """The seed files contain no prompts."""


class ExamplesError(PairmillError):
    """The few-shot examples file is missing, is empty or contains a malformed line."""


class DatasetError(PairmillError):
    """A data directory has no Parquet files, or lacks an instruction or output column."""


class ModelError(PairmillError):
    """A language model or adapter is missing or invalid."""
