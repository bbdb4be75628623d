"""Scalability tests: plans avoid unnecessary shuffles, Python execution and partition skew."""

import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    input_file_name,
    lit,
    spark_partition_id,
)

import pointframe as pf
from pointframe.jobs.catalog import JOBS
from pointframe.jobs.inputs import read_input
from pointframe.jobs.sql import expected_sql
from pointframe.operators.models import fit_states
from pointframe.plans.execution import repartition_if_small, tasks_for_small_input
from pointframe.plans.joins import lookup_join
from pointframe.plans.ordering import (
    RunningAggregate,
    number_rows,
    quantile_cuts,
    with_inclusive_running_aggregates,
)
from pointframe.plans.scratch import materialize, scratch_path, working_table
from pointframe.streaming.batches import await_all, stream_writer
from tests.helpers import (
    assert_matches_sql,
    count_jobs,
    get_physical_plan,
    sorted_rows,
    sorted_values,
)

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one key and a third share one timestamp."""
    return spark.range(0, N_ROWS, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key",
        "if(id % 3 = 0, 500, id) AS time_ns",
    )


@pytest.fixture
def without_adaptation(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def max_frequency_ratio(values):
    return max(Counter(values).values()) / N_ROWS


def test_parsing_and_encoding_use_one_jvm_stage_and_one_regex_match_per_line(
    spark, data_dir
):
    parsed = pf.well_formed(pf.parse_lines(read_input(spark, data_dir, "raw_lines")))
    plan = get_physical_plan(
        pf.encode_lines(parsed.where("measurement = 'machine' AND time_ns > 0")).select(
            "line"
        )
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("regexp_extract(line") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_rollup_prunes_columns_and_shuffles_once_after_partial_aggregation(
    spark, data_dir
):
    plan = get_physical_plan(JOBS["bucket_aggregate"](spark, data_dir))
    assert (
        "ReadSchema: struct<sensor_id:bigint,time_ns:bigint,h_vel:double,v_vel:double>"
        in plan
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_avg" in plan


def test_mean_by_time_job_sorts_once(spark, data_dir):
    with mock.patch(
        "pointframe.plans.ordering.materialize", side_effect=materialize
    ) as mock_materialize:
        JOBS["mean_by_time"](spark, data_dir)
    assert (
        get_physical_plan(mock_materialize.call_args.args[0]).count("rangepartitioning")
        == 1
    )


def test_streaming_lookup_join_salts_hot_key_above_broadcast_threshold(
    spark, skewed, without_adaptation, tmp_path
):
    skewed.write.parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema(skewed.schema).parquet(str(tmp_path / "rows"))
    joined = lookup_join(
        stream, spark.range(50).toDF("key"), "key", "inner", 0
    ).withColumn("task", spark_partition_id())
    await_all(
        stream_writer(joined, str(tmp_path / "progress"), None).start(
            str(tmp_path / "joined"), "parquet"
        )
    )
    partition_ids = sorted_values(spark.read.parquet(str(tmp_path / "joined")), "task")
    assert (
        len(partition_ids) == skewed.where("key < 50").count()
        and max_frequency_ratio(partition_ids) < 0.4
    )


def test_large_export_runs_as_single_job(spark, data_dir, monkeypatch):
    monkeypatch.setattr("pointframe.plans.execution._UNSPLITTABLE_BYTES", 0)
    assert (
        count_jobs(spark, lambda: JOBS["export_points_to_files"](spark, data_dir)) == 1
    )


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(10**6)
    large_df = spark.range(10**14)
    assert repartition_if_small(large_df) is large_df
    assert tasks_for_small_input(small_df.join(small_df, "id")) is not None


@pytest.mark.parametrize(
    "name",
    [
        "ingest_lines_partial",
        "ingest_lines_atomic",
        "sort_by_time",
        "temperature_at_reading",
        "resume_bulk_push",
    ],
)
def test_large_input_plans_match_reference_sql(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr("pointframe.plans.execution._UNSPLITTABLE_BYTES", 0)
    monkeypatch.setattr("pointframe.plans.ordering._UNSAMPLED_BYTES", 0)
    monkeypatch.setattr("pointframe.plans.joins.estimated_bytes", lambda _: 10**14)
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, expected_sql(name))


def test_lookup_join_salts_hot_key_above_broadcast_threshold(
    spark, skewed, without_adaptation
):
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS doubled")
    salted = lookup_join(skewed, lookup_df, "key", broadcast_bytes=0)
    assert "Broadcast" not in get_physical_plan(
        salted
    ) and "Broadcast" in get_physical_plan(lookup_join(skewed, lookup_df, "key"))
    assert max_frequency_ratio(sorted_values(salted, spark_partition_id())) < 0.3
    for how in ("left", "inner", "anti"):
        assert sorted_rows(
            lookup_join(skewed, lookup_df, "key", how, 0)
        ) == sorted_rows(skewed.join(lookup_df, "key", how))


def test_running_aggregates_match_window_functions_without_partition_skew(
    spark, skewed, without_adaptation
):
    value = col("id")
    boundaries = quantile_cuts(skewed, "time_ns")
    aggregates = {
        "so_far": RunningAggregate(F.sum, value),
        "to_come": RunningAggregate(F.max, value, backward=True),
    }
    actual = with_inclusive_running_aggregates(
        skewed, ["key"], "time_ns", aggregates, boundaries, wanted=lit(True)
    )
    forward, backward = (
        Window.partitionBy("key").orderBy(direction("time_ns"))
        for direction in (asc, desc)
    )
    expected = skewed.select(
        "id", F.sum(value).over(forward), F.max(value).over(backward)
    )
    assert sorted_rows(actual, "id", *aggregates) == sorted_rows(expected)

    spark.conf.set("spark.sql.shuffle.partitions", 200)
    assert (
        max_frequency_ratio(
            row[-1] for row in sorted_rows(actual, *aggregates, spark_partition_id())
        )
        < 0.08
    )


def test_hot_date_partition_is_written_by_multiple_tasks(
    spark, skewed, database, monkeypatch
):
    monkeypatch.setattr("pointframe.sources.store.tasks_for_small_input", lambda *_: 5)
    pf.write_table(
        pf.as_table(skewed.coalesce(1), fields=["id"], time="time_ns"), database, "m"
    )
    assert (
        max_frequency_ratio(
            sorted_values(pf.scan_measurement(spark, database, "m"), input_file_name())
        )
        == 0.2
    )


def test_number_rows_distributes_duplicates_across_partitions(
    skewed, without_adaptation
):
    numbered = number_rows(skewed.select("time_ns"), [desc("time_ns")])
    times = sorted(sorted_values(skewed, "time_ns"), reverse=True)
    assert sorted_rows(numbered, "row_no", "time_ns") == list(enumerate(times, start=1))
    assert max_frequency_ratio(sorted_values(numbered, input_file_name())) < 0.25


def test_fit_states_finds_all_clusters_in_heavily_duplicated_data(spark):
    df = spark.range(3_000).selectExpr(
        "double(CASE WHEN id < 3 THEN id / 100 ELSE id % 2 * 1e6 + 5 END) AS x"
    )
    assert fit_states(df, ["x"], 4).count() == 4
    assert sorted_values(fit_states(df.where("x > 1"), ["x"], 4), "state") == [0, 1]


def test_fit_states_trains_on_all_rows_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(
        "pointframe.operators.models._FIT_TASK_ROWS", 2_000, raising=False
    )
    df = spark.range(0, N_ROWS, numPartitions=2).selectExpr(
        "double(id % 2 * 100 + id % 3) AS x"
    )
    with mock.patch.object(
        KMeans, "fit", autospec=True, side_effect=KMeans.fit
    ) as mock_fit:
        centroids = fit_states(df, ["x"], 2)
    partition_sizes = sorted_values(
        mock_fit.call_args.args[1].groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) <= 2_000
    assert sorted_values(centroids, col("centre")[0]) == pytest.approx([1, 101])


def test_working_table_uses_scratch_dir_and_is_deleted_on_exit(spark):
    with working_table(spark.range(3), "test") as table:
        file = Path(table.inputFiles()[0].removeprefix("file://"))
        assert (
            file.exists()
            and file.parents[1] == Path(scratch_path(spark, "other")).parent
        )
    assert not file.parent.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "test")
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert scratch_path(mock_spark, "test").startswith(
        "hdfs:///shared/pointframe-test-"
    )
