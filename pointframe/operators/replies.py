"""Operators to derive failure reasons, retry decisions and unsent lines from a bulk push's reply log.

A reply log has ``batch_id``, ``attempt``, ``status``, ``headers``, ``body`` and ``responded_at``.
Duplicate log entries are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    forall,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from pointframe.functions.replies import (
    ERROR_HEADERS,
    LINE_ERROR_PHRASES,
    PARTIAL_WRITE_PHRASE,
    THROTTLED_STATUS_CODES,
    get_header,
    json_members,
    line_errors,
    contains_any_phrase,
    retry_wait_ms,
    status_phrase,
    is_success_status,
)
from pointframe.functions.values import has_text, non_empty
from pointframe.operators.batching import number_lines, assign_chunk_numbers
from pointframe.plans.execution import evaluate_once, repartition_if_small
from pointframe.plans.joins import lookup_join
from pointframe.plans.scratch import materialize


def _failed_replies(replies: DataFrame) -> DataFrame:
    return replies.filter(~is_success_status()).distinct()


def _with_json_members(replies: DataFrame) -> DataFrame:
    return evaluate_once(
        repartition_if_small(replies),
        _members=when(~is_success_status(), json_members()),
    )


def _line_errors() -> Column:
    return when(
        contains_any_phrase(col("_members.error"), *LINE_ERROR_PHRASES), line_errors()
    )


def _failure_reason(error_headers: Sequence[str]) -> Column:
    candidates = [
        ("message", col("_members.message")),
        ("error", col("_members.error")),
        *(("header", get_header(name)) for name in error_headers),
        ("body", col("body")),
        ("status", status_phrase()),
    ]
    return coalesce(
        *(
            when(text != "", struct(text.alias("text"), lit(source).alias("source")))
            for source, text in candidates
        )
    )


def failure_reasons(
    replies: DataFrame, error_headers: Sequence[str] = ERROR_HEADERS
) -> DataFrame:
    """Return the failed replies with a human-readable ``reason`` and its ``reason_source``.

    The reason is the first non-empty value among the JSON body's ``message`` and ``error``, an
    error ``header``, the raw ``body`` and the HTTP ``status`` phrase.
    """
    failures_df = _with_json_members(_failed_replies(replies)).withColumn(
        "_reason", _failure_reason(error_headers)
    )
    columns = {"reason": col("_reason.text"), "reason_source": col("_reason.source")}
    return failures_df.withColumns(columns).drop("_members", "_reason")


def explode_rejected_lines(replies: DataFrame) -> DataFrame:
    """Explode failed replies into one row per rejected line reported in the body."""
    return (
        _with_json_members(_failed_replies(replies))
        .select("*", inline(_line_errors()))
        .drop("_members")
    )


def response_rejects(
    replies: DataFrame, error_headers: Sequence[str] = ERROR_HEADERS
) -> DataFrame:
    """Return a dead-letter record per rejected line, or per failed request if no lines are reported."""
    rejects_df = _with_json_members(_failed_replies(replies)).select(
        "*", inline_outer(_line_errors())
    )
    message = coalesce("error_message", _failure_reason(error_headers)["text"])
    return rejects_df.withColumn("error_message", message).drop(
        "_members", "headers", "body"
    )


def retry_decisions(replies: DataFrame, max_retries: int = 1) -> DataFrame:
    """Return the failed replies with a ``decision``, and ``wait_ms`` if the decision is ``retry``."""
    failures_df = (
        _failed_replies(replies)
        .withColumn("_retry_after", non_empty(get_header("retry-after")))
        .withColumn("wait_ms", retry_wait_ms(col("_retry_after"), col("responded_at")))
    )
    decision = (
        when(~col("status").isin(*THROTTLED_STATUS_CODES), "not_retryable")
        .when(col("attempt") > max_retries, "exhausted")
        .when(isnull("wait_ms"), "no_valid_header")
        .otherwise("retry")
    )
    columns = {
        "decision": decision,
        "wait_ms": when(decision == "retry", col("wait_ms")),
    }
    return failures_df.withColumns(columns).drop("_retry_after")


def parse_partial_failures(
    replies: DataFrame, error_headers: Sequence[str] = ERROR_HEADERS
) -> DataFrame:
    """Return the failed replies with their ``reason`` and ``refused`` lines. Requires an ``n_lines`` column.

    ``refused`` is null unless the write was partial and all reported line numbers are within the request.
    """
    errors = when(
        contains_any_phrase(col("_members.error"), PARTIAL_WRITE_PHRASE), line_errors()
    )
    failures_df = evaluate_once(
        _with_json_members(replies.filter(~is_success_status())), refused=errors
    )
    all_in_range = forall(
        "refused.line_number",
        lambda line_number: line_number.between(1, col("n_lines")),
    )
    rejected_lines = when((size("refused") > 0) & all_in_range, col("refused"))
    return failures_df.withColumns(
        {"refused": rejected_lines, "reason": _failure_reason(error_headers)["text"]}
    ).drop("_members")


def unsent_lines(lines: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the lines that still need to be written, based on each request's latest reply.

    ``cause`` is ``unanswered``, ``batch_failed`` or ``line_refused``. The last applies to partial
    writes whose reported line numbers are all in range; only the rejected lines are then returned.
    If batches were sent in chunks, each chunk is evaluated against its own reply.
    """
    sent_df, request_keys = lines.filter(has_text("line")), ["batch_id"]
    if "chunk_no" in replies.columns:
        request_keys.append("chunk_no")
        if "chunk_no" not in lines.columns:
            sent_df = materialize(assign_chunk_numbers(lines, replies), "chunks")
    latest_reply = max_by(struct("status", "headers", "body"), "attempt").alias("last")
    latest_replies_df = _with_json_members(
        replies.groupBy(*request_keys).agg(latest_reply).select(*request_keys, "last.*")
    )
    rejected_line_numbers = when(
        contains_any_phrase(col("_members.error"), PARTIAL_WRITE_PHRASE),
        line_errors()["line_number"],
    )
    statuses_df = latest_replies_df.select(
        *request_keys, "status", rejected_line_numbers.alias("named")
    )

    all_in_range = forall(
        "named", lambda line_number: line_number.between(1, col("n_lines"))
    )
    cause = (
        when(isnull("status"), "unanswered")
        .when((size("named") > 0) & all_in_range, "line_refused")
        .when(~is_success_status(), "batch_failed")
    )
    line_counts_df = sent_df.groupBy(*request_keys).agg(count("*").alias("n_lines"))
    outcomes_df = line_counts_df.join(statuses_df, request_keys, "left").withColumn(
        "cause", cause
    )
    incomplete_df = materialize(outcomes_df.filter(isnotnull("cause")), "unfinished")

    def get_request_lines(requests: DataFrame) -> DataFrame:
        return lookup_join(
            sent_df,
            requests.select(*request_keys, "cause", "status"),
            request_keys,
            "inner",
        )

    is_partial = col("cause") == "line_refused"
    rejected_positions_df = incomplete_df.filter(is_partial).select(
        *request_keys, explode("named").alias("position")
    )
    numbered_df = number_lines(
        get_request_lines(incomplete_df.filter(is_partial)), request_keys
    )
    rejected_lines_df = numbered_df.join(
        rejected_positions_df, [*request_keys, "position"], "semi"
    ).drop("position", "offset")
    return get_request_lines(incomplete_df.filter(~is_partial)).unionByName(
        rejected_lines_df
    )
