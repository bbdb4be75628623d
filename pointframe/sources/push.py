"""Send request bodies to a server in parallel from the executors, with gzip compression and retries.

The caller supplies the transport: any picklable function that takes a ``Request`` and returns a
``Reply``. Delivery is at-least-once, because Spark retries a task if its executor is lost.
"""

import gzip
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    min_by,
    octet_length,
    when,
)

from pointframe.functions.replies import (
    RETRY_DATE_TIME,
    RETRY_MARGIN_MS,
    RETRY_SECONDS,
    THROTTLED_STATUS_CODES,
)
from pointframe.functions.time import MILLISECOND, instant_ns
from pointframe.operators.replies import parse_partial_failures
from pointframe.plans.expand import expand_rows
from pointframe.plans.scratch import save
from pointframe.sources.line_files import split_bodies

GZIP_THRESHOLD = 1_000
# Logged in place of an HTTP status when the sender raises an exception instead of returning a reply.
NO_REPLY_STATUS = 0

_GZIP_LEVEL = 6
_LOG_SCHEMA = """
    attempt int, status int, headers array<struct<key: string, value: string>>, body string,
    responded_at timestamp_ntz, wait_ms bigint, undelivered string
"""


class Request(NamedTuple):
    """A single delivery attempt. ``context`` holds the input row's columns other than ``body``."""

    body: bytes
    gzipped: bool
    attempt: int
    context: Mapping[str, object]

    def text(self) -> bytes:
        """Return the decompressed body."""
        return gzip.decompress(self.body) if self.gzipped else self.body


class Reply(NamedTuple):
    """The server's response to a request."""

    status: int
    headers: Sequence[tuple[str, str]] = ()
    body: str | None = None


Sender = Callable[[Request], Reply]


def dry_run(_: Request) -> Reply:
    """Discard the request and return a successful reply."""
    return Reply(204)


def with_compression(
    payloads: DataFrame, gzip_threshold: int | Column = GZIP_THRESHOLD
) -> DataFrame:
    """Add ``body_bytes`` and a ``gzipped`` flag that is true for bodies of at least ``gzip_threshold`` bytes."""
    body_bytes = octet_length("body").cast("bigint")
    return payloads.withColumns(
        {"body_bytes": body_bytes, "gzipped": body_bytes >= gzip_threshold}
    )


def push_batches(
    payloads: DataFrame,
    send: Sender,
    log_path: str,
    gzip_threshold: int | Column = GZIP_THRESHOLD,
    retries: int = 1,
    sleep: Callable[[float], None] = time.sleep,
    concurrency: int | None = None,
) -> DataFrame:
    """Send each row's ``body``, log every reply to a new table at ``log_path``, and return the log.

    Throttled requests are retried up to ``retries`` times, after the ``wait_ms`` logged with the
    reply. A request's final reply therefore has a null ``wait_ms``. If that reply is a failure,
    ``undelivered`` holds the request body. Failures do not stop other requests, and reading the
    log does not resend anything. ``concurrency`` limits the number of in-flight requests; by
    default each task sends its own partition, without a shuffle.
    """

    def send_with_retries(row: dict) -> Iterator[tuple]:
        text = row.pop("body")
        body = (
            gzip.compress(text.encode(), _GZIP_LEVEL, mtime=0)
            if row["gzipped"]
            else text.encode()
        )
        for attempt in range(1, retries + 2):
            reply = _try_send(send, Request(body, row["gzipped"], attempt, row))
            now = datetime.now(UTC).replace(tzinfo=None)
            wait_ms = retry_delay_ms(reply, now) if attempt <= retries else None
            undelivered = (
                text if wait_ms is None and not 200 <= reply.status <= 299 else None
            )
            log_record = (
                attempt,
                reply.status,
                list(reply.headers),
                reply.body,
                now,
                wait_ms,
                undelivered,
            )
            yield log_record, len(undelivered or "") + len(reply.body or "")
            if wait_ms is None:
                return
            sleep(wait_ms / 1_000)

    requests_df = with_compression(
        payloads.repartition(concurrency) if concurrency else payloads, gzip_threshold
    )
    return save(expand_rows(requests_df, send_with_retries, _LOG_SCHEMA), log_path)


def final_replies(log_df: DataFrame) -> DataFrame:
    """Return the final reply to each request in a ``push_batches`` log."""
    return log_df.filter(isnull("wait_ms"))


def dead_letters(
    log_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the full text of each undelivered ``line`` from a push of ``pack_lines`` bodies, using only the log.

    ``cause`` is ``line_refused`` or ``batch_failed``, and ``error_message`` is the server's error for
    that line or request. ``passthrough_columns`` are copied from the log to the result.
    """
    failures_df = parse_partial_failures(final_replies(log_df))
    rejects_by_line = failures_df.select("batch_id", inline("refused")).groupBy(
        "batch_id", "line_number"
    )
    line_errors_df = rejects_by_line.agg(
        min_by("error_message", "item_no").alias("error_message")
    )
    batch_error = when(isnull("refused"), col("reason")).alias("reason")
    lines_df = split_bodies(
        failures_df.select(
            "batch_id", *passthrough_columns, "status", batch_error, "undelivered"
        ),
        "undelivered",
    )
    cause = (
        when(isnotnull("reason"), "batch_failed")
        .otherwise("line_refused")
        .alias("cause")
    )
    return (
        lines_df.join(line_errors_df, ["batch_id", "line_number"], "left")
        .select(
            *passthrough_columns,
            "line",
            cause,
            "status",
            coalesce("error_message", "reason").alias("error_message"),
        )
        .filter(isnotnull("error_message"))
    )


def _try_send(send: Sender, request: Request) -> Reply:
    try:
        return send(request)
    except Exception as error:
        return Reply(NO_REPLY_STATUS, body=f"{type(error).__name__}: {error}")


def retry_delay_ms(reply: Reply, now: datetime) -> int | None:
    """Return the ``Retry-After`` delay in milliseconds plus a safety margin, or None if the reply is not retryable."""
    header_values = (
        value for name, value in reply.headers if (name or "").lower() == "retry-after"
    )
    retry_after = next(header_values, None) or ""
    if reply.status not in THROTTLED_STATUS_CODES:
        return None
    if re.fullmatch(RETRY_SECONDS, retry_after):
        return int(retry_after) * 1_000 + RETRY_MARGIN_MS
    if not re.fullmatch(RETRY_DATE_TIME, retry_after):
        return None
    try:
        retry_at_ns = instant_ns(retry_after)
    except ValueError:
        return None
    return max(
        0, retry_at_ns // MILLISECOND - instant_ns(now) // MILLISECOND + RETRY_MARGIN_MS
    )
