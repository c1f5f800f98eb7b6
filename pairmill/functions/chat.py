"""Column expressions for chat messages, represented as arrays of ``struct<role, content>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    element_at,
    flatten,
    isnull,
    lit,
    named_struct,
    octet_length,
    transform,
    when,
)

MESSAGES_TYPE = "array<struct<role: string, content: string>>"


def message(role: str, content: Column | str) -> Column:
    """Build a single message struct."""
    return named_struct(lit("role"), lit(role), lit("content"), content)


def empty_messages() -> Column:
    """Return an empty message array."""
    return array().cast(MESSAGES_TYPE)


def chat_messages(
    user: Column | str, assistant: Column | str, system: Column | str | None = None
) -> Column:
    """Build a user/assistant exchange, prepending a system message if ``system`` is non-null (even ``''``)."""
    exchange = array(message("user", user), message("assistant", assistant))
    if system is None:
        return exchange
    return when(isnull(system), exchange).otherwise(
        concat(array(message("system", system)), exchange)
    )


def preamble(system_prompt: Column | str, examples: Column | str) -> Column:
    """Build the messages sent to the teacher before each instruction: the system prompt, then few-shot examples.

    Unlike in a training record, an empty system prompt is omitted. ``examples`` is an array of
    ``struct<instruction, output>`` and may be null.
    """
    system = when(
        octet_length(system_prompt) > 0, array(message("system", system_prompt))
    )
    few_shot = flatten(
        transform(examples, lambda ex: chat_messages(ex["instruction"], ex["output"]))
    )
    return concat(
        coalesce(system, empty_messages()), coalesce(few_shot, empty_messages())
    )


def conversation(preamble_messages: Column | str, instruction: Column | str) -> Column:
    """Append the instruction as a user message to the preamble, which may be null."""
    return concat(
        coalesce(preamble_messages, empty_messages()),
        array(message("user", instruction)),
    )


def last_exchange(messages: Column | str) -> list[Column]:
    """Extract ``user_text`` and ``assistant_text`` from the last two messages of a training record."""
    return [
        element_at(messages, -2)["content"].alias("user_text"),
        element_at(messages, -1)["content"].alias("assistant_text"),
    ]
