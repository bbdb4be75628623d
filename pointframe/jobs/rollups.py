"""Downsampling, retention and compaction jobs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from pointframe.functions.line_format import format_tags
from pointframe.functions.points import sorted_entries
from pointframe.functions.values import finite, has_text, is_finite, non_empty
from pointframe.jobs.inputs import (
    MOTION_FIELDS,
    NOW,
    arrival_ns,
    resolve_output_folder,
    read_parsed_lines,
    read_raw_points,
    read_input,
    fill_missing_sample_times,
    require_unused_output_folder,
    with_sensor_tags,
)
from pointframe.model import SLOT_TYPES
from pointframe.operators import rollup
from pointframe.operators.parse import malformed, well_formed
from pointframe.operators.series import merge_corrections
from pointframe.operators.tables import as_table, clean_table
from pointframe.plans.execution import run_concurrently, union_all
from pointframe.plans.scratch import save, working_table
from pointframe.sources import maintenance
from pointframe.sources.database import Database, create_database, scan_measurement
from pointframe.sources.store import WriteId
from pointframe.sources.writer import replace_table, write_points, write_table

TIERS = ("5m", "1h", "1d")
SCHEDULE = ("2025-03-14 23:02", "2025-03-14 23:31", NOW)

FIVE_MINUTE_STATS_SQL = """
SELECT date_bin('5 minutes', "time") AS window_start, "unit", avg("avg") AS avg, max("max") AS max
FROM "stat"
GROUP BY window_start, "unit"
"""


def to_stat_table(stats: DataFrame) -> DataFrame:
    """Convert unit statistics to the ``stat`` measurement table."""
    return as_table(
        stats, ["unit"], {"avg": "avg_value", "max": "max_value"}, "time_ns"
    )


def _stat_aggregates() -> Mapping[str, Column]:
    return {"avg": avg("avg"), "max": F.max("max")}


def _arrived_before(cutoff: str) -> Column:
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")


def downsample_write_back(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str = "5 minutes",
    lookback: str = "1 hour",
    now: str = NOW,
) -> DataFrame:
    """Write ``stat``, downsample its ``lookback`` window into ``stat_downsampled``, and return the rollup."""
    path = create_database(spark, resolve_output_folder(spark, output)).path
    target = "stat_downsampled"
    replace_table(
        to_stat_table(read_input(spark, data_dir, "unit_stats")), path, "stat"
    )
    maintenance.downsample(
        spark, path, "stat", target, every, _stat_aggregates(), lookback, now
    )
    return scan_measurement(spark, path, target).select(
        lit(target).alias("measurement"),
        "time_ns",
        col("avg").alias("avg_value"),
        col("max").alias("max_value"),
    )


def downsample_by_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql: str = FIVE_MINUTE_STATS_SQL,
    every: str = "5 minutes",
    lookback: str = "1 hour",
    now: str = NOW,
) -> DataFrame:
    """Run a custom rollup query over the ``lookback`` window, and overwrite that range of the rollup.

    Each row's timestamp is its ``window_start``, the start of a bucket of width ``every``.
    """
    path = create_database(spark, resolve_output_folder(spark, output)).path
    target = "stat_downsampled"
    replace_table(
        to_stat_table(read_input(spark, data_dir, "unit_stats")), path, "stat"
    )
    maintenance.downsample_with_sql(spark, path, sql, target, every, lookback, now)
    return scan_measurement(spark, path, target).drop("time")


def refresh_rollup_on_schedule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the trailing-hour rollup at each time in ``SCHEDULE``, using the rows received before it.

    ``run_no`` identifies the run that last wrote each bucket.
    """
    path = create_database(spark, resolve_output_folder(spark, output)).path
    stats = read_input(spark, data_dir, "unit_stats")
    for run_no, now in enumerate(SCHEDULE, start=1):
        available_stats = clean_table(to_stat_table(stats.filter(_arrived_before(now))))
        aggs = {**_stat_aggregates(), "n_rows": count("*"), "run_no": lit(run_no)}
        maintenance.downsample_table(
            available_stats, path, "stat_downsampled", "5 minutes", aggs, "1 hour", now
        )
    return scan_measurement(spark, path, "stat_downsampled").selectExpr(
        "time_ns",
        "n_rows",
        "avg AS avg_value",
        "max AS max_value",
        "int(run_no) AS run_no",
    )


def rollup_tiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write speed rollups per location at each resolution in ``TIERS`` to make long-range queries cheap."""
    path = create_database(spark, resolve_output_folder(spark, output)).path
    speeds = read_input(spark, data_dir, "sensor_readings").filter(is_finite("h_vel"))
    # Pre-aggregate by sensor to keep the lookup join small, even for high-volume sensors.
    sensor_summaries = rollup.summarize(speeds, TIERS[0], ["h_vel"], ["sensor_id"])
    enriched = with_sensor_tags(sensor_summaries, data_dir, "location")
    tiers = {f"sensor_{tier}": tier for tier in TIERS}
    maintenance.write_rollup_tiers(enriched, path, tiers, ["h_vel"], ["location"])
    tier_dfs = [
        scan_measurement(spark, path, name).withColumn("tier", lit(tier))
        for name, tier in tiers.items()
    ]
    return union_all(tier_dfs).selectExpr(
        "tier",
        "location",
        "time_ns",
        "count_h_vel AS n_values",
        "avg_h_vel",
        "min_h_vel",
        "max_h_vel",
    )


def downsample_all_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None, every: str = "1 hour"
) -> DataFrame:
    """Downsample every numeric field in the lines into ``<measurement>_downsampled``, and return the rollups.

    No predefined schema is required. Malformed lines are written to ``<output>/quarantine``. Raises
    ``ValueError`` if a rollup cannot be stored, such as when a tag name collides with an aggregate name.
    """
    path = create_database(spark, require_unused_output_folder(spark, output)).path
    suffix = "_downsampled"
    malformed_text = when(isnotnull("error_message"), col("line"))
    with working_table(
        read_parsed_lines(spark, data_dir).withColumn("line", malformed_text), "parsed"
    ) as parsed:
        points = rollup.rollup_to_points(
            rollup.rollup_fields(well_formed(parsed), every), suffix
        )
        write_tasks = partial(write_points, points, path), partial(
            save, malformed(parsed), f"{path}/quarantine"
        )
        rejects, _ = run_concurrently(spark, write_tasks)
    if first_reject := rejects.first():
        raise ValueError(
            f"a rollup of {first_reject.measurement} could not be stored: {first_reject.error_message}"
        )
    stored = (
        Database(spark, path)
        .points()
        .withColumn("tag_text", format_tags(sorted_entries("tags")))
    )
    return rollup.points_to_rollup(stored, suffix, keep=["tag_text"]).select(
        "measurement",
        "tag_text",
        "field_key",
        "time_ns",
        "n_values",
        "avg_value",
        "max_value",
    )


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retention: str = "2 days",
    first_run: str = "2025-03-12",
    now: str = NOW,
) -> DataFrame:
    """Load the readings in two batches, enforce retention after each, and return hourly stats for both tiers."""
    path = create_database(spark, resolve_output_folder(spark, output)).path
    readings = read_input(spark, data_dir, "sensor_readings")
    in_first_load = _arrived_before(first_run)
    for load_index, (load_filter, run_time) in enumerate(
        [(in_first_load, first_run), (~in_first_load, now)]
    ):
        batch_df = as_table(
            readings.filter(load_filter), {"id": "sensor_id"}, MOTION_FIELDS, "time_ns"
        )
        write_table(
            batch_df,
            path,
            "sensor",
            write_id=WriteId(f"readings of {data_dir}", load_index),
        )
        maintenance.expire_rows(spark, path, "sensor", retention, run_time)

    tiers = {
        "summary": scan_measurement(spark, path, "sensor_summary"),
        "raw": rollup.summarize(
            scan_measurement(spark, path, "sensor"), "1 hour", MOTION_FIELDS, ["id"]
        ),
    }
    field_stats = (
        struct(
            lit(field),
            col(f"count_{field}"),
            rollup.summary_mean(field),
            col(f"max_{field}"),
        ).cast(
            "struct<field_key: string, n_values: bigint, avg_value: double, max_value: double>"
        )
        for field in MOTION_FIELDS
    )
    hourly_stats = union_all(
        [table.withColumn("tier", lit(tier)) for tier, table in tiers.items()]
    )
    sensor_id = col("id").cast("bigint").alias("sensor_id")
    unpivoted = hourly_stats.select(
        "tier", sensor_id, "time_ns", inline(array(*field_stats))
    )
    return unpivoted.filter("n_values > 0").select(
        "tier",
        "sensor_id",
        "field_key",
        "time_ns",
        "n_values",
        "avg_value",
        "max_value",
    )


def bucket_aggregate(
    spark: SparkSession, data_dir: str, every: str = "5 minutes"
) -> DataFrame:
    """Compute mean and maximum speeds per sensor and time bucket over the full history."""
    aggs = {"n_rows": count("*")}
    for field in ("h_vel", "v_vel"):
        aggs |= {
            f"avg_{field}": avg(finite(field)),
            f"max_{field}": F.max(finite(field)),
        }
    readings = read_input(spark, data_dir, "sensor_readings")
    buckets = rollup.bucket_aggregate(readings, every, aggs, ["sensor_id"])
    return buckets.withColumnRenamed("time_ns", "bucket_start_ns")


def mean_by_time(
    spark: SparkSession, data_dir: str, every: str = "1 second"
) -> DataFrame:
    """Compute the mean of the unit averages per time bucket, with row numbers in descending time order."""
    return rollup.mean_by_time(
        read_input(spark, data_dir, "unit_stats"),
        "stat",
        "avg_value",
        every,
        numbered=True,
    )


def bucket_selectors(
    spark: SparkSession, data_dir: str, every: str = "5 minutes"
) -> DataFrame:
    """Select each unit's first, last, minimum and maximum value per bucket to preserve a chart's shape."""
    stats = read_input(spark, data_dir, "unit_stats").withColumn(
        "unit", non_empty("unit")
    )
    buckets = rollup.bucket_selectors(
        stats, "avg_value", every, ["unit"], ties=["stat_id"]
    )
    return buckets.withColumnRenamed("time_ns", "bucket_start_ns")


def fill_empty_buckets(
    spark: SparkSession, data_dir: str, since: str = "2025-03-01", until: str = NOW
) -> DataFrame:
    """Resample temperatures to hourly means per location, gap-filling empty buckets."""
    samples = fill_missing_sample_times(
        read_input(spark, data_dir, "temperatures")
    ).filter(has_text("location"))
    return rollup.fill_buckets(samples, "value", "1 hour", since, until, ["location"])


def upsert_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load: str = "2025-03-08",
) -> DataFrame:
    """Load the points received before ``second_load``, upsert the rest, and return one row per field."""
    path = resolve_output_folder(spark, output)
    points = read_raw_points(spark, data_dir)
    in_first_load = _arrived_before(second_load)
    maintenance.upsert_points(
        points.filter(in_first_load), path, "point_id", arrival_ns()
    )
    merged = maintenance.upsert_points(
        points.filter(~in_first_load), path, "point_id", arrival_ns()
    )
    return merged.withColumn("tag_text", format_tags("series")).select(
        "measurement", "tag_text", "time_ns", "field_key", "point_id", *SLOT_TYPES
    )


def compact_sensor_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the sensor history, deduplicating redelivered readings and merging corrections."""
    path = create_database(spark, resolve_output_folder(spark, output)).path
    readings = read_input(spark, data_dir, "sensor_readings")
    merged = merge_corrections(readings, ["sensor_id"], MOTION_FIELDS, "reading_id")
    fields = [*MOTION_FIELDS, "n_versions"]
    replace_table(
        as_table(merged, {"id": "sensor_id"}, fields, "time_ns"), path, "sensor"
    )
    return scan_measurement(spark, path, "sensor").selectExpr(
        "bigint(id) AS sensor_id", "time_ns", *fields
    )
