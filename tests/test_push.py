"""Tests for building requests, sending them and parsing replies. All replies are synthetic."""

import json
import re
import uuid
from datetime import datetime
from email.message import Message
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import pointframe as pf
from pointframe.jobs.inputs import SCHEMAS
from pointframe.jobs.pushes import (
    load_battery_reports,
    push_lines_with_retry,
    route_line_requests,
    send_point_batches,
)
from pointframe.plans.execution import create_local_dataframe
from pointframe.plans.ordering import POSITIONS_PER_SLICE
from pointframe.sources.push import NO_REPLY_STATUS, final_replies, retry_delay_ms
from pointframe.sources.remote import RemoteQuery
from tests.awkward_inputs import write_inputs
from tests.helpers import (
    make_lines,
    get_physical_plan,
    sorted_rows,
    run_sql,
    sorted_values,
)

NOON = datetime(2025, 3, 1, 12, 0, 0, 999)
LINE_ERROR = {"error_message": "bad", "line_number": 2, "original_line": "m v"}
PARTIAL_WRITE_ERROR = "partial write of line protocol occurred"


def make_replies(spark, *replies):
    rows = [
        (n, 1, reply.status, list(reply.headers), reply.body, NOON)
        for n, reply in enumerate(replies, start=1)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["write_responses"])


def make_error_reply(data, *headers):
    return pf.Reply(
        400, headers, json.dumps({"error": PARTIAL_WRITE_ERROR, "data": data})
    )


def test_batch_lines_preserves_order_and_skips_empty_lines_and_batches(spark):
    lines = make_lines(spark, ["a", None, "b", "", "c\nd"], [None]).repartition(3)
    assert sorted_rows(pf.batch_lines(lines, 2)) == [
        (1, 1, 1, 2, "a\nb"),
        (1, 2, 5, 1, "c\nd"),
    ]
    assert sorted_values(pf.batch_lines(lines), "body") == ["a\nb\nc\nd"]
    assert sorted_values(pf.batch_lines(lines, max_bytes=2), "body") == [
        "a",
        "b",
        "c\nd",
    ]


def test_batch_lines_without_limit_builds_one_body_with_one_shuffle(spark):
    bodies = pf.batch_lines(make_lines(spark, "abcde"))
    assert re.findall(r"\) (Exchange|Window)", get_physical_plan(bodies)) == [
        "Exchange"
    ]
    assert sorted_rows(bodies) == [(1, 1, 5, "a\nb\nc\nd\ne")]


@pytest.mark.parametrize("failing", [1, 2])
def test_resumed_push_queues_only_failed_and_unsent_chunks(spark, tmp_path, failing):
    def send(request):
        return pf.Reply(500 if request.context["chunk_no"] == failing else 204)

    lines = make_lines(spark, ["a", "", "b", "c", "d", "e", "f", "g"], ["h"])
    log = pf.push_batches(
        pf.batch_lines(lines, 2).filter("batch_id = 1 AND chunk_no != 3"),
        send,
        str(tmp_path / "log"),
    )
    expected = [(line, "batch_failed") for line in ("ab", "cd")[failing - 1]] + [
        (line, "unanswered") for line in "efh"
    ]
    assert sorted_rows(pf.unsent_lines(lines, log), "line", "cause") == expected


class RecordingSender:
    """Fake sender that records each request to a JSON file."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, request):
        option_names = ("db_name", "time_unit", "accept_partial", "unit_problem")
        options = {name: request.context.get(name) for name in option_names}
        record = options | {
            "body": request.text().decode(),
            "gzipped": request.body.startswith(b"\x1f\x8b"),
        }
        (self.folder / f"{request.context['batch_id']}.request").write_text(
            json.dumps(record)
        )
        return pf.Reply(204)

    def requests(self, *keys):
        records = (
            (int(file.stem), json.loads(file.read_text()))
            for file in self.folder.glob("*.request")
        )
        return sorted(
            (batch_id, *map(request.get, keys)) for batch_id, request in records
        )


def test_send_point_batches_compresses_and_skips_batches_without_database(
    spark, data_dir, tmp_path
):
    recorder = RecordingSender(tmp_path)
    batches = send_point_batches(spark, data_dir, send=recorder)
    assert (
        not batches.filter("db_name IS NULL").isEmpty()
        and not batches.filter("gzipped").isEmpty()
    )
    expected = sorted_rows(
        batches.dropna(), "batch_id", "db_name", "body", "gzipped", lit("nanosecond")
    )
    assert recorder.requests("db_name", "body", "gzipped", "time_unit") == sorted(
        expected
    )
    assert {
        accept_partial for _, accept_partial in recorder.requests("accept_partial")
    } == {True, False}


def test_requests_include_write_options_and_invalid_batches_are_flagged_or_quarantined(
    spark, tmp_path_factory
):
    input_dir = write_inputs(tmp_path_factory.mktemp("inputs"))
    output_dir = tmp_path_factory.mktemp("output")
    route_sender, push_sender = (
        RecordingSender(tmp_path_factory.mktemp("requests")) for _ in range(2)
    )
    options = ("db_name", "time_unit", "accept_partial")
    outcomes = route_line_requests(spark, input_dir, str(output_dir), route_sender)
    push_lines_with_retry(spark, input_dir, send=push_sender)

    sent_df = outcomes.filter("outcome = 'sent'")
    quarantined_df = outcomes.filter("outcome != 'sent'")
    assert route_sender.requests(*options) == sorted(
        sorted_rows(sent_df, "batch_id", *options)
    )
    assert set(route_sender.requests(*options, "body")) < set(
        push_sender.requests(*options, "body")
    )
    flagged = sorted_rows(
        quarantined_df.filter("outcome != 'no_database'"), "batch_id", "outcome"
    )
    assert flagged and set(flagged) <= set(push_sender.requests("unit_problem"))
    saved_counts = (
        spark.read.parquet(str(output_dir / "held_back"))
        .groupBy("batch_id", "outcome")
        .count()
    )
    assert sorted_rows(saved_counts) == sorted_rows(
        quarantined_df, "batch_id", "outcome", "n_lines"
    )


def test_batch_with_units_normalizes_aliases_and_flags_mixed_or_unknown_units(spark):
    units = [
        (1, "ns"),
        (1, None),
        (1, "nanosecond"),
        (2, "s"),
        (2, "ms"),
        (3, "s"),
        (3, "ms"),
        (3, "h"),
    ]
    rows = [
        (batch_id, line_number, "m v=1", unit)
        for line_number, (batch_id, unit) in enumerate(units)
    ]
    lines = create_local_dataframe(
        spark, rows, "batch_id int, line_number int, line string, time_unit string"
    )
    bodies = pf.batch_with_units(lines)
    expected = [
        (1, "nanosecond", None),
        (2, None, "mixed_units"),
        (3, None, "unknown_unit"),
    ]
    assert sorted_rows(bodies, "batch_id", "time_unit", "unit_problem") == expected


def test_chunk_boundaries_are_exact_across_slices(spark):
    n_lines = 3 * POSITIONS_PER_SLICE
    columns = (
        "1 AS batch_id",
        "id AS line_number",
        "if(id % 7 = 0, '', string(id)) AS line",
    )
    lines = spark.range(n_lines).selectExpr(*columns)
    non_empty_lines = [str(n) for n in range(n_lines) if n % 7]
    expected = [
        "\n".join(non_empty_lines[start : start + 999])
        for start in range(0, len(non_empty_lines), 999)
    ]
    assert sorted_rows(pf.batch_lines(lines, 999), "chunk_no", "body") == list(
        enumerate(expected, start=1)
    )


def test_pack_lines_limits_batch_size_and_preserves_all_lines(spark):
    lines = spark.range(0, 50_000, numPartitions=2).selectExpr("string(id) AS line")
    bodies = pf.pack_lines(lines, 12_000).collect()
    assert sorted(body.n_lines for body in bodies) == [1_000] * 2 + [12_000] * 4
    assert len({body.batch_id for body in bodies}) == 6
    assert sorted(
        int(line) for body in bodies for line in body.body.split("\n")
    ) == list(range(50_000))


def test_push_batches_compresses_retries_and_continues_after_failures(spark, tmp_path):
    def record_event(event):
        (tmp_path / f"{uuid.uuid4().hex}.event").write_text(str(event))

    def send(request):
        text = request.text().decode()
        record_event((text, request.attempt, request.body.startswith(b"\x1f\x8b")))
        if text == "crash":
            raise ConnectionError("reset")
        throttled = text == "always" or (text == "once" and request.attempt == 1)
        return (
            pf.Reply(429, [("Retry-After", "42")])
            if throttled
            else pf.Reply(503 if text == "no" else 204)
        )

    bodies = pf.batch_lines(
        make_lines(spark, ["éé"], ["once"], ["always"], ["no"], ["crash"])
    )
    log = pf.push_batches(
        bodies,
        send,
        str(tmp_path / "log"),
        gzip_threshold=4,
        sleep=record_event,
        concurrency=3,
    )
    final_attempts = sorted(
        sorted_rows(final_replies(log), "batch_id", "attempt", "status", "undelivered")
    )
    assert final_attempts == [
        (1, 1, 204, None),
        (2, 2, 204, None),
        (3, 2, 429, "always"),
        (4, 1, 503, "no"),
        (5, 1, NO_REPLY_STATUS, "crash"),
    ]
    assert "ConnectionError: reset" in sorted_values(pf.failure_reasons(log), "reason")

    attempts = [
        ("éé", 1),
        ("once", 1),
        ("once", 2),
        ("always", 1),
        ("always", 2),
        ("no", 1),
        ("crash", 1),
    ]
    expected = [str((text, attempt, text != "no")) for text, attempt in attempts] + [
        "43.0"
    ] * 2
    assert sorted(event.read_text() for event in tmp_path.glob("*.event")) == sorted(
        expected
    )


def test_throttled_bulk_load_delivers_all_lines(spark, data_dir):
    def send(request):
        return (
            pf.Reply(429, [("retry-after", "0")])
            if request.attempt == 1
            else pf.Reply(204)
        )

    replies_df = final_replies(
        load_battery_reports(
            spark, data_dir, send=send, max_lines=500, sleep=lambda _: None
        )
    )
    sql = """
        SELECT count(*) FROM battery_readings
        WHERE coalesce(vehicle, empty_cells::VARCHAR, total_cells::VARCHAR) IS NOT NULL OR isfinite(charge_percent)"""
    summary = replies_df.groupBy("status", "attempt").agg(
        F.max("n_lines"), F.sum("n_lines")
    )
    assert sorted_rows(summary) == [(204, 2, 500, *run_sql(data_dir, sql)[1][0])]


def test_retry_delay_ms_matches_retry_decisions(spark):
    expected_delays = {
        "0": 1_000,
        "999999999": 10**12,
        "2025-03-01T12:00:05": 6_000,
        "2025-03-01T12:00:00.0019999": 1_001,
        "2025-03-01T11:00:00": 0,
    }
    invalid_values = [
        "",
        "1234567890",
        "-1",
        "1.5",
        "٣",
        "soon",
        "2025-02-30T00:00:00",
        "2025-03-01T12:00:05Z",
    ]
    expected_delays |= dict.fromkeys(invalid_values)
    replies = [
        pf.Reply(503, [("RETRY-AFTER", value), ("retry-after", "9")])
        for value in expected_delays
    ]
    assert [retry_delay_ms(reply, NOON) for reply in replies] == list(
        expected_delays.values()
    )
    decisions = sorted(
        sorted_rows(
            pf.retry_decisions(make_replies(spark, *replies)), "batch_id", "wait_ms"
        )
    )
    assert [delay for _, delay in decisions] == list(expected_delays.values())


def test_response_rejects_builds_dead_letter_records(spark):
    line_reject = [(2, "bad", "m v")]
    batch_reject = [(None, PARTIAL_WRITE_ERROR, None)]
    text_reply = make_error_reply([LINE_ERROR], ("Content-Type", "text/plain"))
    cases = [
        (make_error_reply([LINE_ERROR]), line_reject),
        (make_error_reply({"error_message": "only"}), [(None, "only", None)]),
        (make_error_reply([None, {"error_message": ""}, LINE_ERROR]), line_reject),
        (make_error_reply([LINE_ERROR | {"line_number": "2"}]), line_reject),
        (make_error_reply([LINE_ERROR | {"line_number": ""}]), [(None, "bad", "m v")]),
        *(
            (make_error_reply([LINE_ERROR | {"line_number": value}]), batch_reject)
            for value in ("x", True, {"a": 1}, 2**31)
        ),
        (make_error_reply([LINE_ERROR, "text"]), batch_reject),
        (text_reply, [(None, text_reply.body, None)]),
        (
            pf.Reply(400, body=text_reply.body[:-9]),
            [(None, text_reply.body[:-9], None)],
        ),
        (pf.Reply(500, [("x-store-error", "full")], "ignored"), [(None, "full", None)]),
        (pf.Reply(413), [(None, "Request Entity Too Large", None)]),
        (pf.Reply(499), [(None, "Status 499", None)]),
        (make_error_reply([LINE_ERROR])._replace(status=200), []),
    ]
    rejects = pf.response_rejects(make_replies(spark, *(reply for reply, _ in cases)))
    actual = sorted(
        sorted_rows(
            rejects, "batch_id", "line_number", "error_message", "original_line"
        )
    )
    assert actual == [
        (n, *reject)
        for n, (_, expected) in enumerate(cases, start=1)
        for reject in expected
    ]


def test_unsent_lines_excludes_accepted_lines(spark):
    lines = make_lines(spark, *[["a", "", "b"]] * 4)
    replies = make_replies(
        spark,
        pf.Reply(204),
        make_error_reply([LINE_ERROR, LINE_ERROR]),
        make_error_reply([LINE_ERROR | {"line_number": 3}]),
    )
    assert sorted_rows(
        pf.unsent_lines(lines, replies), "batch_id", "line", "cause"
    ) == [
        (2, "b", "line_refused"),
        (3, "a", "batch_failed"),
        (3, "b", "batch_failed"),
        (4, "a", "unanswered"),
        (4, "b", "unanswered"),
    ]


def test_chunked_push_is_resumable_from_log(spark, tmp_path):
    second_line_error_reply = make_error_reply([LINE_ERROR])

    def send(request):
        return (
            second_line_error_reply
            if request.context["chunk_no"] == 2
            else pf.Reply(204)
        )

    lines = make_lines(spark, ["a", "b", "", "c", "d", "e"])
    log = pf.push_batches(pf.batch_lines(lines, 2), send, str(tmp_path / "log"))
    unsent = pf.unsent_lines(pf.assign_chunks(lines, 2), log)
    assert sorted_rows(unsent, "line_number", "line") == [(5, "d")]


@pytest.mark.parametrize("status", [204, 302, 429])
def test_http_sender_posts_body_and_returns_any_status(status):
    headers = Message()
    headers["Location"] = "http://elsewhere.invalid/"
    response = mock.MagicMock(status=status, code=status, headers=headers)
    response.__enter__.return_value, response.read.return_value = response, b"said"
    # The token is a dummy test credential.
    send = pf.HttpSender(
        "http://store.invalid/write?org=o",
        {"db": "db_name"},
        {"Authorization": "Token made-up"},
    )
    with mock.patch(
        "urllib.request.HTTPHandler.http_open", return_value=response
    ) as mock_http_open:
        reply = send(pf.Request(b"zipped", True, 1, {"db_name": "a/b"}))
    (request,) = mock_http_open.call_args.args
    assert (request.get_method(), request.data) == ("POST", b"zipped")
    assert request.full_url == "http://store.invalid/write?org=o&db=a%2Fb"
    assert (
        request.get_header("Content-encoding"),
        request.get_header("Authorization"),
    ) == ("gzip", "Token made-up")
    assert reply == pf.Reply(status, headers.items(), "said") and "made-up" not in repr(
        send
    )


def test_flight_fetcher_sends_query_as_ticket():
    with mock.patch("pyarrow.flight.connect") as mock_connect:
        do_get = mock_connect.return_value.__enter__.return_value.do_get
        do_get.return_value.read_all.return_value = pa.table({"v": [1]})
        result = pf.FlightFetcher("grpc://store.invalid")(
            RemoteQuery("db", "SELECT $a", "sql", {"a": 1}, {})
        )
    ticket = json.loads(do_get.call_args.args[0].ticket)
    assert ticket == {
        "database": "db",
        "sql_query": "SELECT $a",
        "query_type": "sql",
        "params": {"a": 1},
    }
    assert result.num_rows == 1


@pytest.mark.parametrize(
    "body",
    ['{"message":"a"},"x":{"y":1}', '{"message":"a"},{}', '{"message":"a"}],"x":[1'],
)
def test_failure_reason_falls_back_to_raw_body_for_json_with_trailing_data(spark, body):
    reasons = pf.failure_reasons(make_replies(spark, pf.Reply(400, (), body)))
    assert sorted_rows(reasons, "reason", "reason_source") == [(body, "body")]
