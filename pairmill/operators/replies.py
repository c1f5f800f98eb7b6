"""Convert teacher logs into pairs: batch replies from local teachers and call attempts from remote ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    expr,
    least,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from pairmill.functions import strict_json
from pairmill.functions.text import null_to_empty
from pairmill.operators.barrier import with_pushdown_barrier
from pairmill.operators.numbering import top_n_per_group
from pairmill.operators.quality import DEFAULT_RULES, KEPT, QualityRules, with_verdict
from pairmill.reporting import value_count_exprs
from pairmill.teachers.retry import (
    ERROR_WAITS,
    MAX_ATTEMPTS,
    RATE_LIMIT_WAITS,
    RATE_LIMITED,
    SUCCESS,
)

OUTCOMES = ("answered", "rate_limited", "failed", "unfinished")
_ATTEMPT_COLUMNS = ("attempt", "http_status", "answered", "output")


def zip_replies(batches: DataFrame) -> DataFrame:
    """Zip each batch's ``requests`` and ``outputs`` into one row per pair; ``place`` is the 1-based position.

    Unmatched requests and outputs are dropped. A batch with an ``error_text`` produces an empty output
    for every request, ignoring any outputs it returned.
    """
    has_error = col("error_text").isNotNull()
    outputs = coalesce(when(~has_error, col("outputs")), array())
    num_pairs = when(has_error, size("requests")).otherwise(
        least(size("requests"), size("outputs"))
    )
    zipped = posexplode(F.slice(arrays_zip("requests", "outputs"), 1, num_pairs)).alias(
        "index", "pair"
    )
    return (
        batches.withColumn("outputs", outputs)
        .select("batch_id", "experiment_id", "teacher_model", zipped)
        .select(
            "batch_id",
            "experiment_id",
            (col("index") + 1).alias("place"),
            null_to_empty("pair.requests.instruction").alias("instruction"),
            null_to_empty("pair.outputs").alias("output"),
            null_to_empty("pair.requests.source_seed").alias("source_seed"),
            null_to_empty("teacher_model").alias("teacher_model"),
        )
    )


def parse_responses(calls: DataFrame) -> DataFrame:
    """Replace each attempt's ``response_body`` with the parsed ``answered`` and ``output`` columns.

    An attempt is answered if it succeeded with valid JSON that has an object at ``choices[0].message``.
    Its output is that message's ``content`` if it is a string, otherwise ``''``.
    """
    body = when(col("http_status") == SUCCESS, col("response_body"))
    choice = strict_json.first_element(
        strict_json.get_field(strict_json.parse(body), "choices")
    )
    return with_pushdown_barrier(
        calls.withColumn("_message", strict_json.get_field(choice, "message")),
        answered=strict_json.is_object("_message"),
        output=null_to_empty(
            strict_json.string_value(strict_json.get_field("_message", "content"))
        ),
    ).drop("_message", "response_body")


def with_outcome(requests: DataFrame) -> DataFrame:
    """Derive ``attempts``, ``outcome`` and ``wait_seconds`` from ``tries``, a request's earliest attempts in order."""
    backoff_terms = (
        f"case when attempts <= {i} or get(tries, {i}).http_status = {SUCCESS} then 0 "
        f"when get(tries, {i}).http_status = {RATE_LIMITED} then {rate_limit_wait} else {error_wait} end"
        for i, (rate_limit_wait, error_wait) in enumerate(
            zip(RATE_LIMIT_WAITS, ERROR_WAITS)
        )
    )
    last_attempt = element_at("tries", col("attempts"))
    outcome = (
        when(last_attempt["answered"], "answered")
        .when(last_attempt["http_status"] == SUCCESS, "failed")
        .when(col("attempts") < MAX_ATTEMPTS, "unfinished")
        .when(last_attempt["http_status"] == RATE_LIMITED, "rate_limited")
        .otherwise("failed")
    )
    num_attempts = expr(
        f"int(coalesce(nullif(array_position(tries.http_status, {SUCCESS}), 0), size(tries)))"
    )
    wait_seconds = expr(" + ".join(backoff_terms))
    return requests.withColumn("attempts", num_attempts).withColumns(
        {"outcome": outcome, "wait_seconds": wait_seconds}
    )


def resolve_requests(attempts: DataFrame) -> DataFrame:
    """Deduplicate the attempts from :func:`parse_responses` and aggregate them into one row per ``request_id``.

    Each row has the outcome, the ``output`` of the last counted attempt, and the first attempt's values for
    the other columns. Select only the required columns beforehand, since all of them are shuffled.
    """
    value_cols = [column for column in attempts.columns if column != "request_id"]
    deduplicated = attempts.dropDuplicates(["request_id", "attempt"])
    requests = (
        top_n_per_group(
            deduplicated, MAX_ATTEMPTS, "try_no", by=["request_id"], order=["attempt"]
        )
        .groupBy("request_id")
        .agg(sort_array(collect_list(struct("try_no", *value_cols))).alias("tries"))
    )
    return with_outcome(requests).selectExpr(
        "request_id",
        *(
            f"tries[0].{column} as {column}"
            for column in value_cols
            if column not in _ATTEMPT_COLUMNS
        ),
        "attempts",
        "outcome",
        *(
            ["element_at(tries, attempts).output as output"]
            if "output" in value_cols
            else []
        ),
        "wait_seconds",
    )


def build_retry_report(calls: DataFrame) -> DataFrame:
    """Aggregate outcomes, retries and backoff time by experiment and the date of each request's first attempt."""
    attempts = parse_responses(calls).selectExpr(
        "request_id",
        "attempt",
        "http_status",
        "answered",
        "experiment_id",
        "date(called_at) as call_date",
    )
    return (
        resolve_requests(attempts)
        .groupBy("experiment_id", "call_date")
        .agg(
            F.count("*").alias("requests"),
            *(
                count.alias(outcome)
                for outcome, count in value_count_exprs("outcome", OUTCOMES).items()
            ),
            count_if(col("attempts") > 1).alias("retried"),
            F.sum("attempts").alias("attempts"),
            F.sum("wait_seconds").alias("wait_seconds"),
        )
    )


def compute_batch_losses(
    calls: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """For each batch with a failed request, count the answers that were paid for but discarded with the batch."""
    attempts = parse_responses(calls).select(
        "request_id", "batch_id", "instruction", *_ATTEMPT_COLUMNS
    )
    is_answered = col("outcome") == "answered"
    passes_quality = is_answered & (col("verdict") == KEPT)
    return (
        with_verdict(resolve_requests(attempts), rules)
        .groupBy("batch_id")
        .agg(
            F.min(when(col("outcome") == "failed", col("request_id"))).alias(
                "first_failed_request"
            ),
            F.count("*").alias("requests"),
            count_if(is_answered).alias("answers_lost"),
            count_if(passes_quality).alias("good_answers_lost"),
            F.sum(when(passes_quality, col("output_words")).otherwise(0)).alias(
                "words_lost"
            ),
        )
        .where("first_failed_request is not null")
    )
