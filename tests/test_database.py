"""Tests for database writes, reads, failure recovery and idempotency."""

import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, translate, unix_seconds

import pointframe as pf
from pointframe.functions.time import DAY, HOUR, MINUTE
from pointframe.model import role_of
from pointframe.plans.execution import create_local_dataframe
from pointframe.sources.database import database_path
from pointframe.sources.slots import SLOTS_PER_TYPE
from pointframe.sources.store import Store
from pointframe.sources.writer import REJECTED_BATCHES, ingest_routed
from tests import brute_force
from tests.helpers import (
    count_jobs,
    make_lines,
    make_points,
    collect_points,
    get_physical_plan,
    sorted_rows,
    sorted_values,
)


def make_stat_table(spark, *rows):
    return pf.as_table(
        create_local_dataframe(spark, rows, "time bigint, v double"),
        fields=["v"],
        time="time",
    )


def stored(spark, database, measurement="m"):
    return sorted_rows(
        pf.scan_measurement(spark, database, measurement), "time_ns", "v"
    )


def test_ingested_line_is_read_as_typed_columns_sorted_by_name(spark, database):
    line = 'host10,tag=empty name="intel",mem_total=2048,disk_free=100i,isActive=true 1700000000'
    pf.ingest_lines(make_lines(spark, [line]), database, "s")
    table = pf.scan_measurement(spark, database, "host10")
    assert [(column.name, role_of(column)) for column in table.schema] == [
        ("disk_free", "field::integer"),
        ("isActive", "field::boolean"),
        ("mem_total", "field::float"),
        ("name", "field::string"),
        ("tag", "tag"),
        ("time", "timestamp"),
        ("time_ns", "timestamp"),
    ]
    row = (100, True, 2048.0, "intel", "empty", 1700000000, 1700000000 * 10**9)
    assert sorted_rows(table.withColumn("time", unix_seconds("time"))) == [row]
    (file,) = Path(database).glob(
        "tables/write=*/database=main/table=host10/day=2023-11-14/*.parquet"
    )
    parquet_rows = (
        pq.ParquetFile(file).read(["i0", "b0", "f0", "s0", "t0", "time_ns"]).to_pylist()
    )
    assert parquet_rows == [
        {
            "i0": 100,
            "b0": True,
            "f0": 2048.0,
            "s0": "intel",
            "t0": "empty",
            "time_ns": row[-1],
        }
    ]


def test_schema_evolves_and_is_enforced_on_later_writes(spark, database):
    pf.write_points(
        make_points(spark, ("m", {}, {"v": 1.0, "never": None}, 1)),
        database,
        {"env": "test"},
    )
    new_points = make_points(
        spark,
        ("m", {}, {"v": 2}, 2),
        ("m", {}, {"V": "upper"}, 3),
        (None, {}, {"v": 1.0}),
    )
    rejects = pf.write_points(new_points, database)
    assert sorted_rows(rejects, "line_number", "outcome") == [
        (1, "conflict"),
        (3, "malformed"),
    ]
    db = pf.Database(spark, database)
    assert sorted_rows(db.columns()) == [
        ("m", "V", "string"),
        ("m", "env", "tag"),
        ("m", "v", "float"),
    ]
    assert db.scan("m").columns == ["V", "env", "time", "time_ns", "v"]
    expected = [("m", {"env": "test"}, {"v": 1.0}, 1), ("m", {}, {"V": "upper"}, 3)]
    assert collect_points(db.points("line_number bigint")) == expected
    assert sorted_rows(
        pf.query_sql(spark, database, 'SELECT "V" FROM m WHERE v IS NULL')
    ) == [("upper",)]
    with pytest.raises(TypeError, match="stored as field::float"):
        pf.write_table(pf.as_table(spark.range(1), fields={"v": "id"}), database, "m")


def test_column_and_measurement_names_accept_arbitrary_text(spark, database):
    confusable_names = [
        "µs",
        "μs",
        "i",
        "I",
        "İ",
        "ı",
        "s",
        "ſ",
        "σ",
        "ς",
        "a_",
        "A",
        "a",
        "a$",
    ]
    special_names = [
        "*",
        ".",
        " ",
        "\0",
        "\n",
        "\\",
        "\\u0041",
        "%41",
        "{a,b}",
        "_metadata",
        "_group",
        "x" * 400,
    ]
    fields = {
        name: index for index, name in enumerate(confusable_names + special_names)
    }
    points = [(name, {}, fields, 1) for name in ("\0\n*", "[a]/../b", "y" * 400)]
    assert pf.write_points(make_points(spark, *points), database).isEmpty()
    assert (
        collect_points(pf.Database(spark, database).points("line_number bigint"))
        == points
    )
    table = pf.scan_measurement(spark, database, points[0][0])
    assert sorted_values(pf.encode_table(table, "m"), "line") == [
        brute_force.encode("m", {}, fields, 1)
    ]


def test_parsed_lines_can_be_written_and_corrected_rejects_reingested(spark, database):
    parsed = pf.parse_lines(make_lines(spark, ["m v=1 1", "m v=2;5 2"]))
    rejects = pf.write_points(parsed, database, {"env": "test"})
    assert sorted_rows(rejects, "line", "error_message") == [
        ("m v=2;5 2", "the text does not follow the line syntax")
    ]
    assert pf.ingest_lines(
        rejects.withColumn("line", translate("line", ";", ".")), database
    ).isEmpty()
    assert stored(spark, database) == [(1, 1.0), (2, 2.5)]


def test_types_are_inferred_in_time_order_without_line_numbers(spark, database):
    points = make_points(
        spark, ("m", {}, {"v": "later"}, 2), ("m", {}, {"v": 1.0}, 1)
    ).drop("line_number")
    assert sorted_values(pf.write_points(points, database), "time_ns") == [2]
    with pytest.raises(ValueError, match="batch column"):
        pf.write_points(points, database, accept_partial=False)
    assert stored(spark, database) == [(1, 1.0)]


def test_missing_database_or_measurement_raises(spark, database, tmp_path):
    points = make_points(spark, ("m", {}, {"v": 1}))
    with pytest.raises(FileNotFoundError):
        pf.write_points(points, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="required"):
        pf.write_points(points, "")
    with pytest.raises(LookupError):
        pf.scan_measurement(spark, database, "absent")
    assert pf.Database(spark, database).rejects().isEmpty()


def test_columns_exceeding_slot_limit_round_trip(spark, database):
    tags, fields = (
        {f"{prefix}{n:03}": f"{n}" for n in range(SLOTS_PER_TYPE + 2)}
        for prefix in ("tag", "text")
    )
    points = [("m", tags, fields, 1), ("narrow", {}, {"v": 1.0}, 2)]
    pf.write_points(make_points(spark, *points), database)
    df = spark.sql(
        "SELECT 'a' AS tag129, 'b' AS text000, 'c' AS new, 3L AS time, 3L AS line_number"
    )
    pf.write_table(
        pf.as_table(df, ["tag129"], ["text000", "new"], "time", keep=["line_number"]),
        database,
        "m",
    )
    pf.compact_files(spark, database)
    db = pf.Database(spark, database)
    new_point = ("m", {"tag129": "a"}, {"text000": "b", "new": "c"}, 3)
    assert collect_points(db.points("line_number bigint")) == [*points, new_point]
    assert sorted_rows(db.scan("m"), "tag129", "text129", "new") == [
        ("129", "129", None),
        ("a", None, "c"),
    ]


def test_job_count_does_not_grow_with_measurements_or_databases(spark, tmp_path):
    def ingest(n_tables):
        columns = (
            f"concat('m', id % {n_tables}, ' v=1 1') AS line",
            f"string(id % {n_tables // 2}) AS db_name",
        )
        lines = spark.range(400).selectExpr(
            "id AS batch_id", "1L AS line_number", "true AS accept_partial", *columns
        )
        return ingest_routed(lines, str(tmp_path / str(n_tables)))

    assert count_jobs(spark, lambda: ingest(200)) <= count_jobs(
        spark, lambda: ingest(2)
    )
    points = pf.Database(spark, database_path(str(tmp_path / "200"), None)).points()
    assert get_physical_plan(points).count("time_ns:bigint") == 1
    assert sorted_values(points.groupBy("measurement").count(), "count") == [2] * 200


def test_each_commit_writes_one_empty_marker(spark, database):
    for day in range(3):
        pf.write_table(make_stat_table(spark, (day * DAY, 1.0)), database, "m")
    assert [
        marker.stat().st_size for marker in Path(database).glob("_writes/[!.]*")
    ] == [0] * 4


def test_exact_time_sql_supports_ordering_binning_and_partition_pruning(
    spark, database
):
    pf.write_table(
        make_stat_table(spark, (1_000_000_001, 1.0), (1_000_000_999, 2.0), (DAY, 3.0)),
        database,
        "m",
    )
    sql = "SELECT time, v FROM m WHERE time > $after AND _day = DATE '1970-01-01' ORDER BY time DESC LIMIT 1"
    latest_df = pf.query_sql(
        spark, database, sql, {"after": 1_000_000_000}, exact_time=True
    )
    assert collect_points(pf.result_points(latest_df)) == [
        (None, {}, {"v": 2.0}, 1_000_000_999)
    ]
    assert sorted_values(pf.row_maps(latest_df), "record") == [
        '{"time":1000000999,"v":2.0}'
    ]
    assert re.search(r"PartitionFilters: .*1970-01-01", get_physical_plan(latest_df))
    binned_df = pf.query_sql(
        spark,
        database,
        "SELECT DISTINCT date_bin('1 second', time) FROM m",
        exact_time=True,
    )
    assert sorted_rows(binned_df) == [(10**9,), (DAY,)]


def test_overlapping_sql_rollups_write_unique_buckets_and_prune_old_partitions(
    spark, database
):
    pf.write_table(
        make_stat_table(
            spark, (0, 9.0), *((DAY + n * 10 * MINUTE, float(n)) for n in range(12))
        ),
        database,
        "m",
    )
    # Corrupt the older partition so that the test fails if it is read.
    for file in Path(database).glob("**/day=1970-01-01/*.parquet"):
        file.write_bytes(b"damaged")
    sql = "SELECT date_bin('30 minutes', time) AS window_start, sum(v) AS v FROM m GROUP BY 1"
    for minutes in (70, 100, 100):
        pf.downsample_with_sql(
            spark, database, sql, "rolled", "30m", "1h", DAY + minutes * MINUTE
        )
    assert stored(spark, database, "rolled") == [
        (DAY + n * 30 * MINUTE, 9.0 * n + 3) for n in range(4)
    ]


def test_expired_rows_are_summarized_once_despite_late_data_and_failed_commits(
    spark, database, monkeypatch
):
    def expire():
        pf.expire_rows(spark, database, "m", "1 day", now=2 * DAY + HOUR)

    pf.write_table(
        make_stat_table(
            spark, (0, 1.0), (DAY + HOUR - 1, 2.0), (DAY + HOUR, 4.0), (3 * DAY, 8.0)
        ),
        database,
        "m",
    )
    expire()
    pf.write_table(make_stat_table(spark, (5, 3.0)), database, "m")
    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(Store, "commit", mock.Mock(side_effect=OSError("lost")))
        expire()
    expire()
    expire()
    assert stored(spark, database) == [(DAY + HOUR, 4.0), (3 * DAY, 8.0)]
    summary = pf.scan_measurement(spark, database, "m_summary")
    assert sorted_rows(summary, "time_ns", "count_v", "avg_v") == [
        (0, 2, 2.0),
        (DAY, 1, 2.0),
    ]
    assert (
        sum(
            path.endswith("table=m/day=1970-01-01")
            for path in pf.Database(spark, database).unused_paths()
        )
        == 2
    )


def test_concurrent_conflicting_schema_changes_raise_write_conflict(spark, database):
    writers = [pf.Database(spark, database) for _ in range(3)]
    schemas = [{"a": "float"}, {"b": "float"}, {"a": "tag"}]
    first_change, *other_changes = (
        writer.declare("m", types) for writer, types in zip(writers, schemas)
    )
    writers[0].commit([first_change])
    for writer, change in zip(writers[1:], other_changes):
        with pytest.raises(pf.WriteConflictError):
            writer.commit([change])


def test_scan_prunes_partitions_outside_time_range(spark, database):
    pf.write_table(
        make_stat_table(spark, (-1, 0.0), (DAY, 1.0), (DAY + 1, 2.0), (3 * DAY, 3.0)),
        database,
        "m",
    )
    table = pf.scan_measurement(spark, database, "m", since=DAY + 1, until=3 * DAY)
    assert sorted_values(table, "v") == [2.0]
    assert {Path(file).parent.name for file in table.inputFiles()} == {"day=1970-01-02"}


def test_write_is_atomic_and_idempotent_with_write_id(spark, database, monkeypatch):
    def ingest():
        return pf.ingest_lines(
            make_lines(spark, ["m v=1 1", "bad"]), database, write_id=pf.WriteId("load")
        )

    def fail_commit(*_):
        raise OSError("lost")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(Store, "commit", fail_commit)
        ingest()
    db = pf.Database(spark, database)
    assert db.columns().isEmpty() and db.rows().isEmpty() and db.rejects().isEmpty()
    assert (ingest().count(), ingest().count()) == (1, 0)
    assert stored(spark, database) == [(1, 1.0)]
    assert pf.Database(spark, database).rejects().count() == 1


def test_concurrent_appends_succeed_and_stale_rewrite_fails(spark, database):
    first_writer, second_writer, rewriter = (
        pf.Database(spark, database) for _ in range(3)
    )
    rewrite = rewriter.stage_range("m", None, make_stat_table(spark, (9, 9.0)))
    first_writer.commit(
        [first_writer.stage_measurement("m", make_stat_table(spark, (1, 1.0)))]
    )
    second_writer.commit(
        [second_writer.stage_measurement("m", make_stat_table(spark, (2, 2.0)))]
    )
    with pytest.raises(pf.WriteConflictError):
        rewriter.commit(rewrite)
    assert stored(spark, database) == [(1, 1.0), (2, 2.0)]
    assert sorted_values(first_writer.scan("m"), "v") == [1.0]


def test_downsampling_replaces_recomputed_buckets_and_keeps_older_ones(spark, database):
    def run_rollup(now_minutes):
        pf.downsample(
            spark,
            database,
            "m",
            "rolled",
            "5m",
            {"v": avg("v")},
            "12m",
            now_minutes * MINUTE,
        )
        return [(time // MINUTE, v) for time, v in stored(spark, database, "rolled")]

    pf.write_table(
        make_stat_table(
            spark, (-1, 1.0), (0, 2.0), (5 * MINUTE - 1, 4.0), (5 * MINUTE, 8.0)
        ),
        database,
        "m",
    )
    assert run_rollup(10) == [(-5, 1.0), (0, 3.0), (5, 8.0)]
    pf.write_table(
        make_stat_table(spark, (0, 100.0), (6 * MINUTE, 10.0)), database, "m"
    )
    assert (
        run_rollup(19)
        == run_rollup(19)
        == run_rollup(5_000)
        == [(-5, 1.0), (0, 3.0), (5, 9.0)]
    )


def test_replay_writes_repairable_rejects_once(spark, database):
    pf.ingest_lines(
        make_lines(spark, ["m v=1 1", "m v=2i 2", "m v=3u", 'm v="x" 4', "bad"]),
        database,
        "s",
        now=7,
    )
    assert sorted_values(pf.replay_rejects(spark, database), "line_number") == [2, 3]
    assert pf.replay_rejects(spark, database).isEmpty()
    assert stored(spark, database) == [(7, 3.0), (10**9, 1.0), (2 * 10**9, 2.0)]
    assert sorted_rows(pf.Database(spark, database).rejects(), "line", "time_unit") == [
        ("bad", "s"),
        ('m v="x" 4', "s"),
    ]


def test_batches_are_routed_to_target_databases(spark, tmp_path):
    option_rows = [(1, "a", None), (2, "A", False), (3, None, None)]
    options = create_local_dataframe(
        spark, option_rows, "batch_id bigint, db_name string, accept_partial boolean"
    )
    lines = make_lines(
        spark, ["m v=1 1", "bad"], ["m v=2i 2", "bad"], ["m v=3 3"]
    ).join(options, "batch_id")
    ingest_routed(lines, str(tmp_path))
    db_paths = {name: database_path(str(tmp_path), name) for name in ("a", "A")}
    assert {name: stored(spark, path) for name, path in db_paths.items()} == {
        "a": [(1, 1.0)],
        "A": [],
    }
    assert sorted_rows(pf.Database(spark, db_paths["A"]).columns()) == [
        ("m", "v", "integer")
    ]
    assert sorted_values(pf.Database(spark, db_paths["A"]).rejects(), "batch_id") == [2]
    assert sorted_rows(Store(spark, str(tmp_path)).read(REJECTED_BATCHES)) == [(3, 1)]


def test_upsert_merges_out_of_order_fields_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    points = make_points(
        spark,
        ("m", {"a": "1", "b": "2"}, {"x": 1, "y": 1}, 0),
        ("m", {}, {"x": 2}, DAY),
        ("m", {"b": "2", "a": "1"}, {"x": 3, "y": None}, 0),
    )
    initial_files = set(
        pf.upsert_points(
            points.filter("line_number > 1"), str(tmp_path), "line_number"
        ).inputFiles()
    )
    for _ in range(2):
        merged = pf.upsert_points(
            points.filter("line_number = 1"), str(tmp_path), "line_number"
        )
        assert sorted_rows(merged, "time_ns", "field_key", "i") == [
            (0, "x", 3),
            (0, "y", 1),
            (DAY, "x", 2),
        ]
    assert {
        Path(file).parent.name for file in initial_files & set(merged.inputFiles())
    } == {"day=1970-01-02"}


def test_compaction_merges_files_and_reports_unused_paths(spark, database):
    pf.write_table(make_stat_table(spark, (1, 1.0), (DAY, 5.0)), database, "m")
    pf.write_table(make_stat_table(spark, (2, 2.0)), database, "m")
    pf.compact_files(spark, database)
    files = pf.scan_measurement(spark, database, "m").inputFiles()
    assert len(files) == 2 and stored(spark, database) == [
        (1, 1.0),
        (2, 2.0),
        (DAY, 5.0),
    ]
    unused_dirs = [
        path.partition("write=")[2]
        for path in pf.Database(spark, database).unused_paths()
        if "write=" in path
    ]
    assert len(unused_dirs) == 2 and not any(
        directory in file for directory in unused_dirs for file in files
    )


def test_compaction_preserves_concurrent_appends_and_commits_only_once(spark, database):
    for time in (1, 2):
        pf.write_table(make_stat_table(spark, (time, 0.0)), database, "m")
    first_compactor = pf.Database(spark, database)
    second_compactor = pf.Database(spark, database)
    rewrites = [
        compactor.stage_compaction()
        for compactor in (first_compactor, second_compactor)
    ]
    pf.write_table(make_stat_table(spark, (3, 0.0)), database, "m")
    first_compactor.commit(rewrites[:1])
    with pytest.raises(pf.WriteConflictError):
        second_compactor.commit(rewrites[1:])
    assert stored(spark, database) == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_database_export_and_restore_round_trip(spark, database, tmp_path):
    lines = ['a\\ b,t=x s="two\nlines",u=5u 1', "Other v=0.1 2", "other v=true -3"]
    pf.ingest_lines(make_lines(spark, lines), database)
    pf.export_database(spark, database, str(tmp_path / "backup"), gzip=True)
    assert sorted_values(
        pf.read_lines(spark, str(tmp_path / "backup")), "line"
    ) == sorted(lines)
    restored_path = str(tmp_path / "restored")
    for _ in range(2):
        assert pf.restore_database(
            spark, str(tmp_path / "backup"), restored_path
        ).isEmpty()
    pf.ingest_lines(make_lines(spark, lines[1:2]), database)
    assert sorted_rows(pf.compare_databases(spark, database, restored_path)) == [
        (lines[1], 2, 1)
    ]


@pytest.mark.parametrize("n_extra", [0, SLOTS_PER_TYPE + 2])
def test_database_lines_match_encoded_points(spark, database, n_extra):
    first_batch = [
        (
            "a b,c=d",
            {"z": "x y", "m=": "1,2\n"},
            {"z z": 3e7, "s": 'say "\\"\n', "on": True},
            -1_500,
        ),
        ("narrow", {}, {"v": -0.0} | {f"n{n}": n for n in range(n_extra)}, 2_000),
    ]
    second_batch = [
        ("a b,c=d", {"a": "\t", "é": "\\"}, {"a b": 1e-9, "a!": 7, "s": ""}, 3_000)
    ]
    assert pf.Database(spark, database).lines().isEmpty()
    for points in (first_batch, second_batch):
        pf.write_points(make_points(spark, *points), database)
    db = pf.Database(spark, database)
    # Equals signs are not escaped in measurement names.
    expected = sorted(
        brute_force.encode(*point).replace("c\\=d", "c=d")
        for point in first_batch + second_batch
    )
    assert sorted_values(db.lines(), "line") == expected
    assert sorted_rows(db.lines(0, "us")) == sorted_rows(
        pf.encode_lines(db.points(since=0), "us"), "line"
    )


def test_wide_measurement_adds_no_map_operations_for_other_measurements(
    spark, database
):
    def count_map_lookups(n_fields):
        points = make_points(
            spark,
            ("wide", {}, {f"v{n}": n for n in range(n_fields)}, 1),
            ("m", {}, {"v": 1}, 1),
        )
        with mock.patch.object(
            Store, "stage", autospec=True, side_effect=Store.stage
        ) as mock_stage:
            pf.write_points(points, database)
        (staged_df,) = (
            call.args[2]
            for call in mock_stage.call_args_list
            if call.args[1].name == "tables"
        )
        return get_physical_plan(staged_df).count("element_at")

    assert count_map_lookups(2) == count_map_lookups(40)
    for df in (
        pf.Database(spark, database).points(),
        pf.compare_databases(spark, database, database),
    ):
        assert not re.search("map_filter|transform_keys", get_physical_plan(df))
