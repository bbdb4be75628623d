"""Test every job against reference SQL or a brute-force implementation, using sample and edge-case data."""

import gzip
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointframe.jobs.catalog import JOBS
from pointframe.jobs.sql import expected_sql, list_jobs_with_sql
from pointframe.sources.database import scan_measurement
from pointframe.sources.line_files import read_lines
from tests import brute_force
from tests.awkward_inputs import write_inputs
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    make_lines,
    get_physical_plan,
    sorted_rows,
    run_sql,
    sorted_values,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def inputs(request, spark, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "sample"
        else write_inputs(tmp_path_factory.mktemp("inputs"))
    )


def parsed_lines(input_dir):
    rows = sorted(
        read_input_rows(input_dir, "raw_lines"),
        key=lambda row: (row["batch_id"], row["line_number"]),
    )
    parsed = (
        (row, brute_force.parse(row["line"] or "", row["time_unit"])) for row in rows
    )
    return [(row, *point) for row, point in parsed if point]


@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_job_matches_reference_sql(spark, inputs, name):
    assert_matches_sql(JOBS[name](spark, inputs), inputs, expected_sql(name))


@pytest.mark.parametrize(
    "name", ["write_line_files", "typed_write_and_read", "ingest_by_batch_options"]
)
def test_empty_inputs_produce_empty_results(spark, tmp_path, name):
    input_dir = write_inputs(tmp_path, empty=True)
    assert_matches_sql(JOBS[name](spark, input_dir), input_dir, expected_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "downsample_write_back",
        "downsample_by_sql",
        "rollup_tiers",
        "compact_sensor_readings",
        "upsert_points",
    ],
)
def test_rerun_to_same_directory_is_idempotent(spark, data_dir, tmp_path, name):
    JOBS[name](spark, data_dir, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, data_dir, str(tmp_path)), data_dir, expected_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "copy_results_to_lines",
        "downsample_all_measurements",
        "export_business_tables",
        "export_database",
        "export_points_to_files",
        "migrate_lines",
        "multiline_text_round_trip",
        "route_line_requests",
        "write_line_files",
    ],
)
def test_export_rejects_non_empty_directory_before_writing(
    spark, data_dir, tmp_path, name
):
    (tmp_path / "earlier run").touch()
    with pytest.raises(FileExistsError):
        JOBS[name](spark, data_dir, str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["earlier run"]


@pytest.mark.parametrize(
    ("name", "pattern"),
    [("export_points_to_files", "*.gz"), ("copy_results_to_lines", "lines/*.txt")],
)
def test_exported_files_match_returned_lines(spark, data_dir, tmp_path, name, pattern):
    lines = sorted_values(JOBS[name](spark, data_dir, str(tmp_path)), "line")
    content = b"".join(file.read_bytes() for file in tmp_path.glob(pattern))
    text = (gzip.decompress(content) if pattern.endswith("gz") else content).decode()
    assert sorted(text.split("\n")) == sorted(
        "".join(f"{line}\n" for line in lines).split("\n")
    )


def test_documents_that_cannot_round_trip_are_quarantined(spark, tmp_path):
    columns = {
        "doc_id": [1, 2],
        "text": ["a", "b"],
        "lang": ["en", "en"],
        "source": ["web", "c:\\"],
        "n_chars": [1, 1],
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    valid_df = JOBS["multiline_text_round_trip"](
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert sorted_values(valid_df, "doc_id") == [1]
    assert sorted_values(
        spark.read.parquet(str(tmp_path / "output" / "set_aside")), "doc_id"
    ) == [2]


def test_each_rollup_is_written_to_separate_table(spark, data_dir, tmp_path):
    buckets = JOBS["downsample_all_measurements"](spark, data_dir, str(tmp_path))
    temperature_buckets = buckets.filter(
        "measurement = 'temperature' AND field_key = 'value'"
    )
    table = scan_measurement(spark, str(tmp_path), "temperature_downsampled").dropna(
        subset="`count(value)`"
    )
    assert "location" in table.columns and not table.isEmpty()
    assert_same_rows(
        table.select("time_ns", "`max(value)`"),
        temperature_buckets.select("time_ns", "max_value").collect(),
    )


def test_rollups_serialize_tags_once_per_point_and_quarantine_whole_lines(
    spark, tmp_path
):
    lines = make_lines(
        spark, ["m,b=x\\ y,a=1 v=1,n=2i 1", 'm,a=1,b=x\\ y v=3,s="text" 2', "m v=; 3"]
    )
    lines.write.parquet(str(tmp_path / "raw_lines.parquet"))
    buckets = JOBS["downsample_all_measurements"](
        spark, str(tmp_path), str(tmp_path / "output")
    )
    per_point_plan, _, per_field_plan = get_physical_plan(buckets).partition("explode(")
    assert sorted_rows(buckets) == [
        ("m", "a=1,b=x\\ y", "n", 0, 1, 2.0, 2.0),
        ("m", "a=1,b=x\\ y", "v", 0, 2, 2.0, 3.0),
    ]
    assert sorted_values(
        spark.read.parquet(str(tmp_path / "output" / "quarantine")), "line"
    ) == ["m v=; 3"]
    assert "array_join" in per_point_plan and "array_join" not in per_field_plan


def test_migration_writes_valid_lines_and_quarantines_malformed_lines(
    spark, data_dir, tmp_path
):
    migrated_df = JOBS["migrate_lines"](spark, data_dir, str(tmp_path))
    assert sorted_values(
        read_lines(spark, str(tmp_path / "lines")), "line"
    ) == sorted_values(migrated_df, "line")
    lines = (
        (row["line"], row["time_unit"])
        for row in read_input_rows(data_dir, "raw_lines")
        if row["line"]
    )
    malformed = sorted(
        line for line, unit in lines if not brute_force.parse(line, unit)
    )
    assert (
        sorted_values(spark.read.parquet(str(tmp_path / "quarantine")), "line")
        == malformed
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_parse_lines(spark, inputs):
    def get_received_ns(row):
        return (
            (row["received_at"] - datetime(1970, 1, 1))
            // timedelta(microseconds=1)
            * 1000
        )

    expected = [
        (
            row["batch_id"],
            row["line_number"],
            False,
            name,
            get_received_ns(row) if time is None else time,
            key,
            kind,
        )
        + brute_force.to_slots(value)
        for row, name, columns, time in parsed_lines(inputs)
        for key, kind, value in columns
    ]
    assert_same_rows(
        JOBS["parse_lines"](spark, inputs).filter("NOT malformed"), expected
    )


def test_split_line_files(spark, inputs):
    files = read_input_rows(inputs, "line_files")
    expected = [
        (file["file_id"], *line)
        for file in files
        for line in brute_force.file_lines(file["payload"])
    ]
    assert_same_rows(JOBS["split_line_files"](spark, inputs), expected)


def test_sequential_type_replay(spark, inputs):
    lines = parsed_lines(inputs)
    known_types = {
        (row["measurement"], row["column_name"]): row["column_type"]
        for row in read_input_rows(inputs, "known_columns")
    }
    line_schemas = [
        (name, {key: kind for key, kind, _ in columns}) for _, name, columns, _ in lines
    ]
    expected = [
        (row["batch_id"], row["line_number"], name, *outcome)
        for (row, name, _, _), outcome in zip(
            lines, brute_force.replay(line_schemas, known_types)
        )
    ]
    assert_same_rows(JOBS["sequential_type_replay"](spark, inputs), expected)


def downloaded_points(input_dir):
    for batch in read_input_rows(input_dir, "columnar_batches"):
        for row_no, point in enumerate(
            brute_force.result_points(batch["payload"]), start=1
        ):
            yield batch["chunk_id"], row_no, *point


def test_results_to_points(spark, inputs):
    expected = [
        (
            chunk_id,
            row_no,
            name,
            time,
            "|".join(f"{k}={v}" for k, v in sorted(tags.items())),
            "|".join(sorted(fields)),
        )
        for chunk_id, row_no, name, tags, fields, time in downloaded_points(inputs)
    ]
    assert_same_rows(JOBS["results_to_points"](spark, inputs), expected)


def test_copy_results_to_lines(spark, inputs):
    lines = [
        (chunk_id, row_no, brute_force.encode(name or "imported", *rest))
        for chunk_id, row_no, name, *rest in downloaded_points(inputs)
    ]
    assert_same_rows(
        JOBS["copy_results_to_lines"](spark, inputs), [row for row in lines if row[2]]
    )


def test_coerce_by_role(spark, inputs):
    expected = [
        (
            batch["chunk_id"],
            row_no,
            column_no,
            column.name,
            *brute_force.to_slots(value),
            column.contradicts(value),
        )
        for batch in read_input_rows(inputs, "columnar_batches")
        for column_no, column in enumerate(
            brute_force.result_columns(batch["payload"]) or [], start=1
        )
        for row_no, value in enumerate(column.values, start=1)
    ]
    assert_same_rows(JOBS["coerce_by_role"](spark, inputs), expected)


def test_approx_series_count_is_within_tolerance(spark, inputs):
    series = defaultdict(list)
    for row, name, columns, _ in parsed_lines(inputs):
        for period in (str(row["received_at"].date()), "all"):
            series[name, period].append(
                frozenset(column for column in columns if column[1] == "tag")
            )
    rows = JOBS["approx_series_count"](spark, inputs).collect()
    assert Counter((row.measurement, row.period) for row in rows) == Counter(
        series.keys()
    )
    for row in rows:
        tag_sets = series[row.measurement, row.period]
        assert row.n_lines == len(tag_sets)
        assert row.approx_series == pytest.approx(len(set(tag_sets)), rel=0.03, abs=1)


def test_approx_speed_percentiles_are_within_rank_tolerance(spark, inputs):
    sql = """
        SELECT nullif(model, ''), time_ns, h_vel
        FROM sensor_readings LEFT JOIN sensors USING (sensor_id) WHERE isfinite(h_vel) ORDER BY h_vel"""
    groups, day_ns = defaultdict(list), 86_400 * 10**9
    for model, time, speed in run_sql(inputs, sql)[1]:
        groups[model, time // day_ns * day_ns].append(speed)
    rows = JOBS["approx_speed_percentiles"](spark, inputs).collect()
    assert len(rows) == len(groups)
    for row in rows:
        speeds = groups[row.model, row.day_start_ns]
        assert row.n_values == len(speeds) and row.p50 <= row.p95 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            ranks = [
                rank for rank, speed in enumerate(speeds, start=1) if speed == estimate
            ]
            assert (
                min(abs(rank - quantile * len(speeds)) for rank in ranks)
                <= 0.002 * len(speeds) + 1
            )


def test_motion_state_clusters_are_compact_and_converged(spark, inputs, tmp_path):
    sql = """
        SELECT DISTINCT reading_id, h_vel, h_accel, v_vel, v_accel FROM sensor_readings
        WHERE isfinite(h_vel) AND isfinite(h_accel) AND isfinite(v_vel) AND isfinite(v_accel)
        ORDER BY h_vel, reading_id"""
    readings = run_sql(inputs, sql)[1]
    predictions = JOBS["motion_state_clusters"](
        spark, inputs, str(tmp_path / "centres")
    ).collect()
    state_by_id = {row.reading_id: row.motion_state for row in predictions}
    assert len(predictions) == len(readings) and set(state_by_id.values()) == {
        0,
        1,
        2,
        3,
    }

    features = np.array([r[1:] for r in readings])
    states = np.array([state_by_id[r[0]] for r in readings])
    centroids = np.array([features[states == state].mean(axis=0) for state in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(features, 4)
    )
    assert (squared_distances.argmin(axis=1) == states).mean() >= 0.99
    assert ((features - centroids[states]) ** 2).sum() <= 0.75 * baseline_inertia
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 4


def test_temperature_forecast_outperforms_mean_baseline_on_holdout(spark, data_dir):
    sql = """
        WITH samples AS (
            SELECT DISTINCT sample_id, location, value,
                   coalesce(time_ns, epoch_ns(received_at)) < epoch_ns(TIMESTAMP '2025-03-13') AS is_history
            FROM temperatures WHERE isfinite(value) AND location <> '')
        SELECT sample_id, abs(value - avg(value) FILTER (is_history) OVER (PARTITION BY location)) AS miss
        FROM samples QUALIFY NOT is_history AND miss IS NOT NULL"""
    baseline_errors = dict(run_sql(data_dir, sql)[1])
    rows = JOBS["temperature_forecast"](spark, data_dir).collect()
    assert sorted(row.sample_id for row in rows) == sorted(baseline_errors)
    forecast_errors = [abs(row.value - row.predicted) for row in rows]
    assert np.median(forecast_errors) <= 0.4 * np.median(list(baseline_errors.values()))
