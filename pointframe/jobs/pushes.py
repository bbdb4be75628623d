"""Jobs that push data in bulk to a remote store and handle its responses."""

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    some,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from pointframe.functions.replies import (
    THROTTLED_STATUS_CODES,
    get_header,
    is_success_status,
)
from pointframe.functions.time import datetime_wide_nanos
from pointframe.functions.values import has_text
from pointframe.jobs.inputs import (
    read_call_options,
    resolve_output_folder,
    read_raw_points,
    read_input,
    require_unused_output_folder,
    with_call_options,
    with_call_tags,
)
from pointframe.model import LINE_ORDER
from pointframe.operators import batching, replies
from pointframe.operators.encode import encode_lines, encode_table
from pointframe.operators.points import order_tags
from pointframe.operators.tables import as_table
from pointframe.plans.joins import broadcast_if_small, lookup_join
from pointframe.plans.scratch import materialize, save
from pointframe.sources.push import (
    GZIP_THRESHOLD,
    Reply,
    Request,
    Sender,
    dry_run,
    final_replies,
    push_batches,
    with_compression,
)

RESPONSE_KEY = ("batch_id", "attempt")
_DIGEST_HEADER = "x-received-sha256"


def _with_request_options(bodies: DataFrame, data_dir: str) -> DataFrame:
    """Join each write call's ``db_name``, ``accept_partial`` and ``gzip_threshold`` onto its request body."""
    options = read_call_options(
        bodies.sparkSession, data_dir, "db_name", "accept_partial", "gzip_threshold"
    )
    joined = bodies.join(broadcast_if_small(options), "batch_id", "left")
    return joined.fillna({"accept_partial": True, "gzip_threshold": GZIP_THRESHOLD})


def batch_lines(spark: SparkSession, data_dir: str, max_lines: int = 100) -> DataFrame:
    """Group each batch's lines into request bodies of at most ``max_lines`` lines, preserving order."""
    return batching.batch_lines(read_input(spark, data_dir, "raw_lines"), max_lines)


def send_point_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    send: Sender = dry_run,
) -> DataFrame:
    """Build each write call's request from its points and options, send it, and return the requests.

    Requests without a database are built but not sent. Responses are logged to ``output``.
    """
    points = with_call_tags(read_raw_points(spark, data_dir), data_dir, "tag_order")
    lines = encode_lines(order_tags(points, col("tag_order"))).withColumn(
        "line_number", col("point_id")
    )
    bodies = batching.batch_lines(lines).withColumn("time_unit", lit("nanosecond"))
    requests = materialize(
        with_compression(
            _with_request_options(bodies, data_dir), col("gzip_threshold")
        ),
        "requests",
    )
    push_batches(
        requests.filter(isnotnull("db_name")),
        send,
        resolve_output_folder(spark, output),
        col("gzip_threshold"),
    )
    return requests.select(
        "batch_id", "db_name", "n_lines", "body", "body_bytes", "gzipped"
    )


def acknowledge(request: Request) -> Reply:
    """Stub sender that accepts any request and returns the SHA-256 digest of its body in a header."""
    return Reply(204, [(_DIGEST_HEADER, hashlib.sha256(request.text()).hexdigest())])


def play_back_reply(request: Request) -> Reply:
    """Replay this attempt's response from ``logged_replies`` (204 if there is none), adding the digest header."""
    ack = acknowledge(request)
    for logged_reply in request.context["logged_replies"] or []:
        if logged_reply["attempt"] == request.attempt:
            headers = [
                (entry["key"], entry["value"])
                for entry in logged_reply["headers"] or []
                if entry
            ]
            return Reply(
                logged_reply["status"], [*ack.headers, *headers], logged_reply["body"]
            )
    return ack


def route_line_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    send: Sender = acknowledge,
) -> DataFrame:
    """Forward each batch of lines with its database, time unit and partial-write flag, and return the outcomes.

    Batches with no database or a time unit problem are not sent, as the server would misinterpret them.
    Their lines are written to ``<output>/held_back``.
    """
    folder = require_unused_output_folder(spark, output)
    lines = read_input(spark, data_dir, "raw_lines")
    outcome = when(isnull("db_name"), "no_database").otherwise(
        coalesce("unit_problem", lit("sent"))
    )
    requests = _with_request_options(
        batching.batch_with_units(lines), data_dir
    ).withColumn("outcome", outcome)
    requests = materialize(
        requests.withColumn("body", when(outcome == "sent", col("body"))), "requests"
    )

    skipped = requests.filter("outcome != 'sent'").select(
        "batch_id", "n_lines", "outcome"
    )
    save(
        lookup_join(
            lines.filter(has_text("line")), skipped.drop("n_lines"), "batch_id", "inner"
        ),
        f"{folder}/held_back",
    )
    response_log = push_batches(
        requests.filter("outcome = 'sent'"),
        send,
        f"{folder}/replies",
        col("gzip_threshold"),
    )
    delivery_cols = (
        "db_name",
        "time_unit",
        "accept_partial",
        get_header(_DIGEST_HEADER).alias("body_sha256"),
    )
    sent = final_replies(response_log).select(*skipped.columns, *delivery_cols)
    return save(
        sent.unionByName(skipped, allowMissingColumns=True), f"{folder}/outcomes"
    )


def push_lines_with_retry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retries: int = 1,
    send: Sender = play_back_reply,
    sleep: Callable[[float], None] | None = None,
) -> DataFrame:
    """Push all lines, retrying when throttled, and return each batch's final response.

    By default this is a dry run that replays logged responses and records retry delays without sleeping.
    Each request includes its ``db_name``, ``time_unit`` and ``accept_partial``, or the
    ``unit_problem`` that would cause ``route_line_requests`` to skip it.
    """
    responses = read_input(spark, data_dir, "write_responses").filter(
        col("attempt").between(1, retries + 1)
    )
    replies_agg = collect_set(struct("attempt", "status", "headers", "body")).alias(
        "logged_replies"
    )
    bodies = batching.batch_with_units(read_input(spark, data_dir, "raw_lines"))
    requests = _with_request_options(bodies, data_dir).join(
        responses.groupBy("batch_id").agg(replies_agg), "batch_id", "left"
    )
    sleep_fn = sleep or ((lambda _: None) if send is play_back_reply else time.sleep)
    response_log = push_batches(
        requests,
        send,
        resolve_output_folder(spark, output),
        col("gzip_threshold"),
        retries,
        sleep_fn,
    )
    return final_replies(response_log).select(
        "batch_id",
        "n_lines",
        get_header(_DIGEST_HEADER).alias("body_sha256"),
        "gzipped",
        col("attempt").alias("attempts"),
        "status",
        is_success_status().alias("delivered"),
    )


def load_battery_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    send: Sender = dry_run,
    database: str = "fleet",
    max_lines: int = 100_000,
    retries: int = 1,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Bulk-load the battery reports into the ``bpack`` measurement, and return the response log.

    Request bodies are large because servers rate-limit requests. Throttled requests are retried
    after the delay that the server specifies.
    """
    table = as_table(
        read_input(spark, data_dir, "battery_readings"),
        tags={"id": "pack_id"},
        fields={
            "vehicle": "vehicle",
            "emptyCells": "empty_cells",
            "totalCells": "total_cells",
            "percent": "charge_percent",
        },
        time=datetime_wide_nanos("measured_at", TimestampNTZType()),
    )
    bodies = batching.pack_lines(encode_table(table, "bpack"), max_lines)
    requests = bodies.withColumns(
        {"db_name": lit(database), "time_unit": lit("ns"), "accept_partial": lit(True)}
    )
    return push_batches(
        requests,
        send,
        resolve_output_folder(spark, output),
        retries=retries,
        sleep=sleep,
    )


def response_line_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the individual lines rejected by the server to a dead-letter table, and return it."""
    rejected_lines = replies.explode_rejected_lines(
        read_input(spark, data_dir, "write_responses")
    )
    dead_letters = rejected_lines.select(
        *RESPONSE_KEY, "item_no", "line_number", "error_message", "original_line"
    )
    return save(dead_letters, resolve_output_folder(spark, output))


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all server rejections: per line if the response identifies lines, otherwise per request."""
    rejects = replies.response_rejects(read_input(spark, data_dir, "write_responses"))
    return rejects.select(
        *RESPONSE_KEY, "line_number", "error_message", "original_line"
    )


def response_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a readable reason for each failed request from the response body, headers or status."""
    failures = replies.failure_reasons(read_input(spark, data_dir, "write_responses"))
    return failures.select(*RESPONSE_KEY, "status", "reason", "reason_source")


def retry_schedule(spark: SparkSession, data_dir: str, retries: int = 1) -> DataFrame:
    """Return the retry decision and backoff delay for each failed request."""
    decisions = replies.retry_decisions(
        read_input(spark, data_dir, "write_responses"), retries
    )
    return decisions.select(*RESPONSE_KEY, "decision", "wait_ms")


def resume_bulk_push(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pending lines of an interrupted push, with their time units, and return them."""
    lines, response_log = (
        read_input(spark, data_dir, name) for name in ("raw_lines", "write_responses")
    )
    pending_lines = save(
        replies.unsent_lines(lines, response_log), resolve_output_folder(spark, output)
    )
    return pending_lines.select(*LINE_ORDER, "line", "cause", "status")


def writer_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report write volume and throttled, delivered, failed and unanswered batch counts per writer and day."""
    batch_stats = (
        read_input(spark, data_dir, "raw_lines")
        .filter(has_text("line"))
        .groupBy("batch_id")
        .agg(
            F.min("received_at").cast("date").alias("write_day"),
            count("*").alias("n_lines"),
            F.sum(octet_length("line")).alias("n_bytes"),
        )
    )
    response_summary = (
        read_input(spark, data_dir, "write_responses")
        .groupBy("batch_id")
        .agg(
            max_by("status", "attempt").alias("status"),
            some(col("status").isin(*THROTTLED_STATUS_CODES)).alias("throttled"),
        )
    )
    batches = with_call_options(
        batch_stats.join(response_summary, "batch_id", "left"), data_dir, "writer"
    )
    return batches.groupBy("writer", "write_day").agg(
        count("*").alias("n_batches"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        count_if("throttled").alias("n_throttled"),
        count_if(is_success_status()).alias("n_delivered"),
        count_if(~is_success_status()).alias("n_failed"),
        count_if(isnull("status")).alias("n_unanswered"),
    )
