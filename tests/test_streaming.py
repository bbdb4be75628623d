"""Streaming results match batch results regardless of micro-batch boundaries, stops and restarts."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import avg

import pointframe as pf
from pointframe.functions.time import HOUR
from pointframe.jobs.catalog import JOBS
from pointframe.jobs.sql import expected_sql
from pointframe.plans.execution import create_local_dataframe
from pointframe.sources.store import Store
from pointframe.streaming.batches import await_all, stream_writer
from pointframe.streaming.keyed import LatestRowStore
from tests.awkward_inputs import write_inputs
from tests.helpers import assert_matches_sql, make_points, sorted_rows, sorted_values

STREAMED_TABLES = (
    "sensor_readings",
    "temperatures",
    "unit_stats",
    "battery_readings",
    "raw_lines",
)
COMMITTING_JOBS = [
    "stream_ingest_lines",
    "durable_sensor_ingest",
    "stream_downsample",
    "stream_closed_buckets",
    "stream_rollup_with_late_rows",
    "stream_latest_values",
    "stream_drop_redeliveries",
]


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("whole"), seed=7)


def append_input_half(source_dir, input_dir, part_index):
    """Append the first or second part of each streamed table to the input directory."""
    for name in (*STREAMED_TABLES, "sensors", "known_columns"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name == "raw_lines":
            table = table.sort_by(
                [("batch_id", "ascending"), ("line_number", "ascending")]
            )
        split_index = len(table) // 3 if name in STREAMED_TABLES else len(table)
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table[split_index:] if part_index else table[:split_index],
            input_dir / f"{name}.parquet" / f"{part_index}.parquet",
        )


@pytest.mark.parametrize("name", COMMITTING_JOBS)
def test_crash_between_commit_and_checkpoint_creates_no_duplicates(
    spark, whole, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "inputs"
    output_dir = str(tmp_path / "output")
    original_commit = Store.commit

    def commit_and_crash(store, changes, write_id=None):
        original_commit(store, changes, write_id)
        if write_id:
            raise OSError("lost after the commit")

    append_input_half(whole, input_dir, 0)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost after the commit"
    ):
        patched.setattr(Store, "commit", commit_and_crash)
        JOBS[name](spark, str(input_dir), output_dir)
    append_input_half(whole, input_dir, 1)
    assert_matches_sql(
        JOBS[name](spark, str(input_dir), output_dir), whole, expected_sql(name)
    )


@pytest.mark.parametrize(
    ("name", "table", "order"),
    [
        ("stream_ingest_lines", "raw_lines", "batch_id"),
        ("stream_closed_buckets", "battery_readings", "measured_at"),
    ],
)
def test_backlog_processed_in_reverse_order_matches_batch_result(
    spark, data_dir, tmp_path, name, table, order
):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by([(order, "descending")])
    input_dir = tmp_path / "inputs"
    (input_dir / f"{table}.parquet").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{data_dir}/known_columns.parquet")[:0],
        input_dir / "known_columns.parquet",
    )
    for file_number, (start, end) in enumerate(
        [(0, 20), (20, 1_000), (1_000, len(rows))], start=1
    ):
        pq.write_table(
            rows[start:end],
            file := input_dir / f"{table}.parquet" / f"{file_number}.parquet",
        )
        os.utime(file, (file_number, file_number))
    result = JOBS[name](
        spark, str(input_dir), str(tmp_path / "output"), files_per_batch=1
    )
    assert len(list(tmp_path.glob("output/progress/commits/[0-9]"))) == 3
    assert_matches_sql(result, input_dir, expected_sql(name))


def test_lowest_batch_id_determines_field_type_even_if_its_file_arrives_last(
    spark, database, tmp_path
):
    (tmp_path / "uploads").mkdir()
    for mtime, (name, line) in enumerate(
        [("2", "m v=1i 2"), ("1", "m v=1 1")], start=1
    ):
        (tmp_path / "uploads" / name).write_text(line)
        os.utime(tmp_path / "uploads" / name, (mtime, mtime))
    rate_limited_stream, unlimited_stream = (
        pf.read_line_stream(spark, str(tmp_path / "uploads"), max_files)
        for max_files in (1, None)
    )
    await_all(
        pf.stream_ingest(
            rate_limited_stream,
            database,
            str(tmp_path / "progress"),
            undivided=unlimited_stream,
        )
    )
    assert sorted_values(pf.Database(spark, database).rejects(), "line") == ["m v=1i 2"]


def test_two_streams_can_add_columns_to_same_measurement_concurrently(
    spark, database, tmp_path
):
    queries = []
    for field in "ab":
        (tmp_path / field).mkdir()
        (tmp_path / field / "lines").write_text(f"m {field}=1 1")
        lines = pf.read_line_stream(spark, str(tmp_path / field))
        queries.append(
            pf.stream_ingest(lines, database, str(tmp_path / f"progress of {field}"))
        )
    await_all(*queries)
    assert sorted_rows(pf.scan_measurement(spark, database, "m"), "a", "b") == [
        (1.0, None),
        (None, 1.0),
    ]


def test_finalized_buckets_are_immutable_and_late_rows_are_stored_separately(
    spark, tmp_path
):
    source_path = str(tmp_path / "rows")
    schema = "time_ns bigint, v double"

    def append_and_process(*rows):
        create_local_dataframe(
            spark, [(hour * HOUR, v) for hour, v in rows], schema
        ).write.mode("append").parquet(source_path)
        buckets = pf.FinalBuckets(
            spark.readStream.schema(schema).parquet(source_path),
            str(tmp_path / "hours"),
            "1h",
            ["v"],
        )
        buckets.follow(str(tmp_path / "progress"))
        return sorted_rows(buckets.closed(), "time_ns", "sum_v"), sorted_rows(
            buckets.late()
        )

    assert append_and_process((10, 1.0), (11, 5.0), (12, 7.0)) == (
        [(10 * HOUR, 1.0)],
        [],
    )
    assert append_and_process((10, 99.0), (11, 1.0), (13, 0.0)) == (
        [(10 * HOUR, 1.0), (11 * HOUR, 6.0)],
        [(10 * HOUR, 99.0)],
    )


def test_latest_rows_are_appended_and_periodically_compacted(spark, tmp_path):
    source_path = str(tmp_path / "rows")
    data_dir_counts = []
    empty_df = spark.range(0).selectExpr("id AS key", "id AS version")
    store = LatestRowStore(
        str(tmp_path / "state"),
        "latest",
        empty_df.schema,
        "key",
        ["version"],
        compact_after=2,
    )
    for rows in ([(1, 5), (2, 5)], [(1, 4)], [(2, 6)]):
        create_local_dataframe(spark, rows, empty_df.schema).write.mode(
            "append"
        ).parquet(source_path)
        await_all(
            store.follow(
                spark.readStream.schema(empty_df.schema).parquet(source_path),
                str(tmp_path / "progress"),
            )
        )
        data_dir_counts.append(
            len({Path(file).parent for file in store.read(spark).inputFiles()})
        )
    assert data_dir_counts == [1, 2, 1] and sorted_rows(store.read(spark)) == [
        (1, 5),
        (2, 6),
    ]


def test_stream_push_dead_letters_rejected_and_failed_lines_and_resumes(
    spark, tmp_path
):
    def fake_send(request):
        lines = request.text().decode().split("\n")
        if "m down=true 1" in lines:
            raise ConnectionError("reset")
        # Synthetic response, not captured from a real server.
        line_error = {"error_message": "too old", "line_number": 2}
        return pf.Reply(
            400,
            body=json.dumps(
                {
                    "error": "partial write of line protocol occurred",
                    "data": [line_error],
                }
            ),
        )

    source_path = str(tmp_path / "lines")
    dead_letter_path = str(tmp_path / "letters")
    for lines in (
        ["m v=1 1", "m down=true 1"],
        ['m s="a\nb" 1', 'm s="c\nd" 2', "m v=3 3"],
    ):
        create_local_dataframe(spark, zip(lines), "line string").coalesce(1).write.mode(
            "append"
        ).parquet(source_path)
        stream = spark.readStream.schema("line string").parquet(source_path)
        await_all(
            pf.stream_push(
                stream, fake_send, "plant", dead_letter_path, str(tmp_path / "progress")
            )
        )
    assert sorted_rows(
        pf.read_dead_letters(spark, dead_letter_path), "line", "cause", "error_message"
    ) == [
        ("m down=true 1", "batch_failed", "ConnectionError: reset"),
        ('m s="c\nd" 2', "line_refused", "too old"),
        ("m v=1 1", "batch_failed", "ConnectionError: reset"),
    ]


def test_export_resumes_from_checkpoint(spark, whole, tmp_path):
    input_dir = tmp_path / "inputs"
    output_dir = str(tmp_path / "output")
    name = "stream_export_points"
    for part_index in (0, 1):
        append_input_half(whole, input_dir, part_index)
        JOBS[name](spark, str(input_dir), output_dir)
    assert_matches_sql(
        JOBS[name](spark, str(input_dir), output_dir), whole, expected_sql(name)
    )


def test_exported_points_are_ingested_and_queryable_while_streams_run(
    spark, database, tmp_path
):
    source_path = str(tmp_path / "points")
    export_path = str(tmp_path / "files")
    initial_points = make_points(spark, ("m", {}, {"s": "a\nb"}, 1))
    initial_points.write.parquet(source_path)
    points = spark.readStream.schema(initial_points.schema).parquet(source_path)
    export_query = pf.stream_export(
        points, export_path, str(tmp_path / "exported"), "1 second"
    )
    export_query.processAllAvailable()
    lines = pf.read_line_stream(spark, export_path)
    ingest_query = pf.stream_ingest(
        lines, database, str(tmp_path / "ingested"), interval="1 second"
    )
    try:
        ingest_query.processAllAvailable()
        assert sorted_values(pf.scan_measurement(spark, database, "m"), "s") == ["a\nb"]
        make_points(spark, ("m", {}, {"s": 5}, 2), ("m", {}, {"s": "c"}, 3)).write.mode(
            "append"
        ).parquet(source_path)
        export_query.processAllAvailable()
        ingest_query.processAllAvailable()
    finally:
        export_query.stop()
        ingest_query.stop()
    assert sorted_values(pf.scan_measurement(spark, database, "m"), "s") == [
        "a\nb",
        "c",
    ]
    assert sorted_values(pf.Database(spark, database).rejects(), "line") == ["m s=5i 2"]


def test_watermark_finalizes_buckets_and_drops_late_rows(spark, tmp_path):
    source_path = str(tmp_path / "rows")
    sink_path = str(tmp_path / "buckets")
    schema = "time_ns bigint, v double"

    def append_and_process(*rows):
        create_local_dataframe(
            spark, [(hour * HOUR, v) for hour, v in rows], schema
        ).write.mode("append").parquet(source_path)
        buckets = pf.stream_downsample(
            spark.readStream.schema(schema).parquet(source_path),
            "1h",
            {"mean": avg("v")},
        )
        await_all(
            stream_writer(buckets, str(tmp_path / "progress"), None).start(
                sink_path, "parquet"
            )
        )
        return sorted_rows(
            spark.read.schema(buckets.schema).parquet(sink_path), "time_ns", "mean"
        )

    assert append_and_process((10, 1.0), (11, 5.0)) == []
    assert append_and_process((10, 3.0), (12, 7.0)) == [(10 * HOUR, 2.0)]
    assert append_and_process((10, 99.0), (13, 0.0)) == [
        (10 * HOUR, 2.0),
        (11 * HOUR, 5.0),
    ]
