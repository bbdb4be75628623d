"""Upserts and rollups shuffle once, using partial aggregation before the shuffle when keys repeat."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    input_file_name,
    lit,
    nullif,
    size,
    spark_partition_id,
)

import pointframe as pf
from pointframe.functions.time import DAY, EARLIEST_NS, HOUR
from pointframe.operators.rollup import (
    rollup_fields,
    rollup_to_points,
    points_to_rollup,
)
from tests.helpers import (
    assert_same_rows,
    make_points,
    get_physical_plan,
    sorted_rows,
    sorted_values,
)

N_POINTS = 10_000


def generate_points(spark, sensor_expr, time_expr):
    """Generate points with fields ``v`` and ``w``, deriving the sensor tag and time from SQL expressions on ``id``."""
    ids_df = spark.range(0, N_POINTS, numPartitions=4)
    return pf.to_points(
        ids_df,
        "m",
        {"sensor": expr(sensor_expr)},
        {"v": "id", "w": expr("id / 2")},
        expr(time_expr),
        ["id"],
    )


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_nodes(node_name, *plans):
    return sum(
        len(re.findall(rf"^\(\d+\) {node_name}$", plan, re.MULTILINE)) for plan in plans
    )


@pytest.fixture
def without_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_upsert_shuffles_and_sorts_once_and_writes_few_files(
    spark, tmp_path, without_coalescing
):
    points = generate_points(spark, "id % 7", f"id * {DAY // 1_000}")
    for batch_filter in ("id % 2 = 0", "id % 4 != 0"):
        with written_plans() as plans:
            merged = pf.upsert_points(points.filter(batch_filter), str(tmp_path), "id")
        assert (count_nodes("Exchange", *plans), count_nodes("Sort", *plans)) == (1, 1)
    assert sorted_values(merged.filter("field_key = 'v'"), "i") == list(range(N_POINTS))
    files_per_day = Counter(Path(file).parent.name for file in merged.inputFiles())
    assert len(files_per_day) == 10 and max(files_per_day.values()) <= 3


def test_upsert_preaggregates_hot_key_and_splits_skewed_timestamp(
    spark, tmp_path, without_coalescing
):
    with written_plans() as plans:
        merged = pf.upsert_points(
            generate_points(spark, "if(id % 5 = 0, 0, id)", "0L"), str(tmp_path), "id"
        )
    assert "partial_max_by" in plans[-1].partition("rangepartitioning")[0]
    latest_ids = [
        point_id
        for point_id in range(N_POINTS)
        if point_id % 5 or point_id == N_POINTS - 5
    ]
    assert sorted_values(merged.filter("field_key = 'v'"), "i") == latest_ids
    assert (
        max(Counter(sorted_values(merged, input_file_name())).values())
        < merged.count() / 4
    )


def test_upsert_handles_empty_batches_null_versions_and_duplicate_points(
    spark, tmp_path
):
    points = make_points(
        spark,
        ("m", {"a": ""}, {"x": 1, "y": "text"}, 5),
        ("m", None, {"x": 2.5, "y": None}, 5),
        ("m", {"a": None}, {"x": 3, "z": True}, 5),
        ("m", {}, {"x": 4}),
        (None, {}, {"x": 5}, 5),
        ("m", {}, {"x": float("nan")}, 5),
    ).withColumn("version", nullif("line_number", lit(3)))
    empty_df = pf.upsert_points(points.limit(0), str(tmp_path), "version")
    assert empty_df.isEmpty()
    assert empty_df.columns == [
        "measurement",
        "series",
        "time_ns",
        "field_key",
        "version",
        "kind",
        "f",
        "i",
        "s",
        "b",
    ]
    for batch_df in (points.union(points), points.limit(0)):
        merged = pf.upsert_points(
            batch_df, str(tmp_path), "version", now=lit(None).cast("bigint")
        )
        assert Counter(sorted_rows(merged.drop("series", "kind"))) == Counter(
            [
                ("m", 5, "x", 2, 2.5, None, None, None),
                ("m", 5, "y", 1, None, None, "text", None),
                ("m", 5, "z", None, None, None, None, True),
                ("m", None, "x", 4, None, 4, None, None),
            ]
        )


@pytest.mark.parametrize(
    ("sensor", "n_shuffles", "combines_first"),
    [("id % 7000", 1, False), ("if(id % 5 = 0, 0, id)", 2, True), ("id % 50", 2, True)],
    ids=["sparse", "one hot series", "dense"],
)
def test_rollup_shuffles_twice_only_when_preaggregation_reduces_rows(
    spark, sensor, n_shuffles, combines_first
):
    points = generate_points(spark, sensor, f"id % 2 * {HOUR} + id")
    rollup_points = rollup_to_points(rollup_fields(points, "2 hours"), "_2h")
    plan = get_physical_plan(rollup_points)
    assert count_nodes("Exchange", plan) == n_shuffles
    assert bool(re.search(r"hashpartitioning\(.*field_key", plan)) == combines_first

    expected_df = points.groupBy(col("tags")["sensor"]).agg(
        count("*"), avg("id"), F.max("id").cast("double")
    )
    actual_df = points_to_rollup(rollup_points, "_2h").filter("field_key = 'v'")
    assert_same_rows(
        actual_df.selectExpr("series[0].value", "n_values", "avg_value", "max_value"),
        expected_df.collect(),
    )
    assert set(sorted_values(rollup_points, size("fields"))) == {6}


def test_rollup_partition_count_scales_with_field_count(spark, monkeypatch):
    monkeypatch.setattr(
        "pointframe.operators.rollup._TASK_FIELDS", 1_000, raising=False
    )
    rollups = rollup_fields(generate_points(spark, "id", "id"), "1 hour")
    assert max(Counter(sorted_values(rollups, spark_partition_id())).values()) < 1_500


@pytest.mark.parametrize("copies", [1, 4])
def test_rollup_preserves_null_keys_and_counts_duplicates(spark, copies):
    points = make_points(
        spark,
        *[
            ("m", {"a": "1", "b": None}, {"x": 1, "s": "text"}, 1),
            ("m", {"b": None, "a": "1"}, {"x": 2.0, "y": None}, 2),
            (None, None, {"x": 3}, -1),
            ("m", {}, {"x": 4}, EARLIEST_NS),
            ("untimed", {}, {"x": 5}),
            ("without fields", {}, {}, 1),
        ]
        * copies,
    ).coalesce(1)
    assert Counter(
        sorted_rows(rollup_fields(points, "1 hour").drop("series"))
    ) == Counter(
        [
            ("m", "x", 0, 2 * copies, 1.5, 2.0),
            (None, "x", -HOUR, copies, 3.0, 3.0),
            ("m", "x", None, copies, 4.0, 4.0),
        ]
    )
    assert rollup_to_points(rollup_fields(points.limit(0), "1 hour"), "_1h").isEmpty()
