"""End-to-end CLI tests, from file ingestion to database export."""

import gzip

import pytest

import pointframe as pf
from pointframe.cli import main
from pointframe.functions.time import DAY
from pointframe.jobs.sql import expected_sql
from tests.helpers import assert_matches_sql, make_lines, sorted_rows, run_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        status = main(list(map(str, args)))
        captured = capsys.readouterr()
        return status, (captured.out + captured.err).strip()

    return run_command


def test_ingest_repair_downsample_query_export_and_push(
    spark, run, tmp_path, monkeypatch
):
    upload_dir, database, export_dir = (
        tmp_path / name for name in ("uploads", "database", "exported")
    )
    upload_dir.mkdir()
    (upload_dir / "a").write_text("stat,unit=t v=1 60\nstat,unit=t v=3i 120\nbroken\n")
    assert run("create-database", database) == (0, "")
    ingest_args = (
        "ingest-files",
        upload_dir,
        database,
        "--precision",
        "s",
        "--write-id",
        "a",
    )
    status, output = run(*ingest_args)
    assert (
        status == 0
        and output.startswith("rejected: 2\n")
        and "expected float, got integer" in output
    )
    assert run(*ingest_args) == (0, "rejected: 0")
    assert run("replay-rejects", database) == (0, "repaired: 1")
    assert "broken" in run("show", database, "rejects")[1]

    run(
        "downsample",
        database,
        "stat",
        "rolled",
        "--field",
        "mean=avg(v)",
        "--by",
        "unit",
        "--now",
        "1970-01-01 00:30",
    )
    sql = "SELECT mean FROM rolled WHERE mean > $low"
    run("query", database, sql, "--param", "low=1.5", "--result", tmp_path / "r")
    assert sorted_rows(spark.read.parquet(str(tmp_path / "r"))) == [(2.0,)]

    run("export", database, export_dir, "--precision", "s", "--gzip")
    lines = (
        b"".join(gzip.decompress(file.read_bytes()) for file in export_dir.glob("*.gz"))
        .decode()
        .splitlines()
    )
    assert sorted(lines) == [
        "rolled,unit=t mean=2.0 0",
        "stat,unit=t v=1.0 60",
        "stat,unit=t v=3.0 120",
    ]
    monkeypatch.setenv("POINTFRAME_MAX_LINES", "1")
    assert run("push", export_dir, tmp_path / "log", "--dry-run") == (
        0,
        "delivered requests: 3, failed: 0",
    )


def test_follow_files_ingests_only_new_files(spark, run, database, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for number in (1, 2):
        (upload_dir / str(number)).write_text(f"m v={number}i {number}")
        assert run("follow-files", upload_dir, database, tmp_path / "progress") == (
            0,
            "",
        )
    assert sorted_rows(pf.scan_measurement(spark, database, "m"), "v") == [(1,), (2,)]


def test_export_reports_skipped_point_count(spark, run, data_dir, tmp_path):
    expected_lines = [
        row[1]
        for row in run_sql(data_dir, expected_sql("encode_lines_at_precision"))[1]
    ]
    status, output = run(
        "export-points",
        f"{data_dir}/raw_points.parquet",
        tmp_path,
        "--precision",
        "s",
        "--gzip",
    )
    assert status == 0 and output.endswith(f"rescaled: {expected_lines.count(None)}")
    written = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.gz")
    ).decode()
    assert sorted(written.split("\n")) == sorted(
        "".join(f"{line}\n" for line in expected_lines if line).split("\n")
    )


def test_user_errors_are_reported_without_traceback(run, data_dir, tmp_path):
    status, output = run(
        "write-points", f"{data_dir}/raw_points.parquet", tmp_path / "absent"
    )
    assert status == 1 and "there is no database" in output
    status, output = run("run", "filter_recent", data_dir, "--set", "lookbak=1h")
    assert status == 1 and "lookbak" in output
    status, output = run("load-batteries", data_dir, tmp_path / "log")
    assert status == 1 and "--url" in output


def test_runs_job_by_name(spark, run, data_dir, tmp_path):
    assert run(
        "run",
        "filter_recent",
        data_dir,
        "--set",
        "lookback=60m",
        "--result",
        tmp_path / "r",
    ) == (0, "")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "r")), data_dir, expected_sql("filter_recent")
    )


def test_backup_restore_retention_and_streaming_push(
    spark, run, database, data_dir, tmp_path
):
    backup = tmp_path / "backup"
    restored = tmp_path / "restored"
    pf.ingest_lines(make_lines(spark, ["m v=1 1", f"m v=2 {3 * DAY + 1}"]), database)
    assert run("export", database, backup) == (0, "")
    assert "is not empty" in run("export", database, backup)[1]
    assert run("restore", backup, restored, "--compare-with", database) == (
        0,
        "rejected: 0\npoints that differ: 0",
    )

    status, output = run("expire", restored, "m", "2 days", "--now", "1970-01-04")
    assert status == 0 and output.endswith("table=m/day=1970-01-01")
    assert (
        str(3 * DAY + 1)
        in run("query", restored, "SELECT min(time) FROM m", "--exact-time")[1]
    )
    stream_dirs = (tmp_path / "letters", tmp_path / "progress")
    assert run("follow-temperatures", data_dir, *stream_dirs, "--dry-run") == (
        0,
        "dead letters: 0",
    )
