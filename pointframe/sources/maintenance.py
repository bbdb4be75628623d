"""Table maintenance: downsampling, rollup tiers, retention, backups and upserts by series and time."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, explode, isnotnull, lit

from pointframe.functions.points import sorted_entries
from pointframe.functions.time import (
    Duration,
    Instant,
    duration_ns,
    instant_column,
    instant_ns,
    utc_day,
)
from pointframe.model import NUMERIC_KINDS, declared_type, role_of
from pointframe.operators.encode import encode_table
from pointframe.operators.points import filter_writable_points
from pointframe.operators.results import coerce_by_role
from pointframe.operators.rollup import (
    bucket_aggregate,
    merge_summaries,
    summarize,
    summary_mean,
)
from pointframe.operators.series import get_latest_rows
from pointframe.operators.tables import as_table, clean_table, tag_names
from pointframe.operators.times import time_state
from pointframe.plans.crowding import estimate_skew
from pointframe.plans.execution import run_concurrently, union_all
from pointframe.plans.scratch import working_table
from pointframe.sources.database import (
    TABLES,
    Database,
    query_sql,
    scan_measurement,
    time_range,
)
from pointframe.sources.line_files import write_lines
from pointframe.sources.store import (
    StagedChange,
    Store,
    Table,
    WriteId,
    affected_days_filter,
)
from pointframe.sources.writer import ingest_files, replace_table

MERGED_POINTS = Table("merged_points", ["day"])


def downsample(
    spark: SparkSession,
    database: str,
    source: str,
    target: str,
    every: Duration,
    aggs: Mapping[str, Column],
    lookback: Duration,
    now: Instant | None = None,
    by: Sequence[str] = (),
) -> None:
    """Roll up the recent rows of one stored measurement into another; see ``downsample_table``."""
    if source == target:
        raise ValueError("a rollup cannot replace the measurement that it is made from")
    now_ns = instant_ns(now)
    recent_df = scan_measurement(
        spark, database, source, _lower_bound(every, lookback, now_ns)
    )
    downsample_table(recent_df, database, target, every, aggs, lookback, now_ns, by)


def downsample_table(
    df: DataFrame,
    database: str,
    target: str,
    every: Duration,
    aggs: Mapping[str, Column],
    lookback: Duration,
    now: Instant | None = None,
    by: Sequence[str] = (),
) -> None:
    """Write one point per time bucket in the ``lookback`` window, with ``aggs`` as its fields.

    The range is extended to bucket boundaries and overwrites the same range of ``target``, so a
    rerun picks up late-arriving rows without duplicating buckets. Older buckets are unchanged.
    Only the tags in ``by`` are kept.
    """
    since = _lower_bound(every, lookback, now)
    buckets_df = bucket_aggregate(df.filter(col("time_ns") >= since), every, aggs, by)
    replace_table(
        as_table(buckets_df, by, list(aggs), "time_ns"), database, target, since
    )


def downsample_with_sql(
    spark: SparkSession,
    database: str,
    sql: str,
    target: str,
    every: Duration,
    lookback: Duration,
    now: Instant | None = None,
    time_column: str = "window_start",
) -> None:
    """Like ``downsample``, but aggregate with a SQL query.

    The query's ``time_column`` must hold the start of each bucket of width ``every``. The query
    sees only the recomputed range, and older day partitions are pruned. Tags that it groups by
    remain tags, and its other columns become fields.
    """
    since = _lower_bound(every, lookback, now)
    buckets_df = coerce_by_role(query_sql(spark, database, sql, since=since))
    tags = tag_names(buckets_df)
    fields = [name for name in buckets_df.columns if name not in (*tags, time_column)]
    replace_table(
        as_table(buckets_df.filter(isnotnull(time_column)), tags, fields, time_column),
        database,
        target,
        since,
    )


def _lower_bound(every: Duration, lookback: Duration, now: Instant | None) -> int:
    start_ns = instant_ns(now) - duration_ns(lookback)
    return start_ns - start_ns % duration_ns(every)


def summary_table(
    summaries_df: DataFrame, fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Convert ``summarize`` output to a cleaned measurement table, adding ``avg_<field>`` for consumers."""
    with_means_df = summaries_df.withColumns(
        {f"avg_{field}": summary_mean(field) for field in fields}
    )
    field_columns = [
        name for name in with_means_df.columns if name not in (*by, "time_ns")
    ]
    return clean_table(as_table(with_means_df, by, field_columns, "time_ns"))


def write_rollup_tiers(
    summaries_df: DataFrame,
    database: str,
    tiers: Mapping[str, Duration],
    fields: Sequence[str],
    by: Sequence[str] = (),
) -> None:
    """Write ``summarize`` output as one measurement per ``{measurement: width}`` entry in ``tiers``.

    Every bucket width must be a multiple of the smallest. All tiers are aggregated from the finest
    tier's counts and sums, so the raw data is read once and each mean equals the mean of the raw
    values. The tiers are published in one commit.
    """
    min_width_ns = min(map(duration_ns, tiers.values()))
    if any(duration_ns(width) % min_width_ns for width in tiers.values()):
        raise ValueError("every tier's width must be a multiple of the finest")
    db = Database(summaries_df.sparkSession, database)
    with working_table(
        merge_summaries(summaries_df, min_width_ns, fields, by), "buckets"
    ) as buckets_df:

        def stage_tier(measurement: str) -> list[StagedChange]:
            tier_df = summary_table(
                merge_summaries(buckets_df, tiers[measurement], fields, by), fields, by
            )
            return db.stage_range(measurement, None, tier_df)

        tier_changes = run_concurrently(
            db.spark, [partial(stage_tier, name) for name in tiers]
        )
        db.commit(change for changes in tier_changes for change in changes)


def stage_summaries(
    db: Database,
    target: str,
    buckets_df: DataFrame,
    every: Duration,
    fields: Sequence[str],
    by: Sequence[str],
) -> list[StagedChange]:
    """Stage a merge of ``summarize`` output into the affected day partitions of a stored rollup."""
    day_filter = affected_days_filter(buckets_df)
    if columns := db.layouts(col("measurement") == target).get(target):
        existing_df = db.view(target, columns, days=day_filter)
        buckets_df = merge_summaries(
            existing_df.unionByName(buckets_df, allowMissingColumns=True),
            every,
            fields,
            by,
        )
    replace_change = db.replacing(db.own(TABLES, target), day_filter)
    return [
        replace_change,
        db.stage_measurement(target, summary_table(buckets_df, fields, by)),
    ]


def expire_rows(
    spark: SparkSession,
    database: str,
    measurement: str,
    retention: Duration,
    now: Instant | None = None,
    summary: str | None = None,
    every: Duration = "1 hour",
) -> None:
    """Aggregate rows older than ``retention`` into a per-series summary and delete them from the source table.

    The summary table, by default ``<measurement>_summary``, holds the ``summarize`` output for the
    numeric fields. Both tables change in one commit, so every row is counted exactly once, even if
    it arrives late or the run is repeated or interrupted. Files from expired day partitions then
    appear in ``unused_paths``.
    """
    db = Database(spark, database)
    cutoff_ns = instant_ns(now) - duration_ns(retention)
    expired_df = db.scan(measurement, until=cutoff_ns)
    fields = [
        column.name
        for column in expired_df.schema
        if declared_type(role_of(column)) in NUMERIC_KINDS
    ]
    target = summary or f"{measurement}_summary"
    tags = tag_names(expired_df)
    with working_table(
        summarize(expired_df, every, fields, tags), "buckets"
    ) as buckets_df:
        summary_changes = stage_summaries(db, target, buckets_df, every, fields, tags)
        db.commit(
            [
                *summary_changes,
                *db.stage_range(measurement, time_range(None, cutoff_ns)),
            ]
        )


def export_database(
    spark: SparkSession,
    database: str,
    path: str,
    measurements: Sequence[str] | None = None,
    since: Instant | None = None,
    precision: str = "ns",
    gzip: bool = False,
) -> None:
    """Export measurements (all by default) as line files to a new or empty directory, for backup or migration."""
    db = Database(spark, database)
    if measurements:
        lines_df = union_all(
            [
                encode_table(db.scan(name, since), name, precision)
                for name in measurements
            ]
        )
    else:
        lines_df = db.lines(since, precision)
    write_lines(lines_df, path, gzip)


def restore_database(
    spark: SparkSession, backup_path: str, database: str, precision: str = "ns"
) -> DataFrame:
    """Idempotently load an ``export_database`` backup into a database and return the rejected lines."""
    database_path = Database.create(spark, database).path
    return ingest_files(
        spark,
        backup_path,
        database_path,
        precision,
        write_id=WriteId(f"restore {backup_path}"),
    )


def compare_databases(
    spark: SparkSession, first_path: str, second_path: str
) -> DataFrame:
    """Return each canonical ``line`` whose counts in the two databases, ``in_first`` and ``in_second``, differ."""
    line_dfs = [
        Database(spark, path).lines().select("line", lit(is_first).alias("is_first"))
        for path, is_first in ((first_path, True), (second_path, False))
    ]
    counts = count_if("is_first").alias("in_first"), count_if(~col("is_first")).alias(
        "in_second"
    )
    return (
        union_all(line_dfs).groupBy("line").agg(*counts).filter("in_first != in_second")
    )


def upsert_points(
    points_df: DataFrame,
    path: str,
    version_column: str,
    now: Column | Instant | None = None,
) -> DataFrame:
    """Upsert points into a table deduplicated by series and time, and return that table.

    The table has one row per field, taken from the point with the highest ``version_column`` that
    sets it, so nulls never overwrite values and the upsert is idempotent. Types are not validated.
    Only the affected day partitions are rewritten.

    A single shuffle, range-partitioned by time and series, serves both the merge and the write: it
    co-locates a point's versions, keeps the days per task low, and splits skewed days or timestamps.
    """
    valid_df = filter_writable_points(
        points_df.filter(time_state(points_df) != "too_large")
    )
    timestamped_df = valid_df.select(
        "measurement",
        sorted_entries("tags").alias("series"),
        coalesce(col("time_ns").cast("bigint"), instant_column(now)).alias("time_ns"),
        version_column,
        "fields",
    )
    point_key = ["time_ns", "measurement", "series"]
    merge_key = [*point_key, "field_key"]
    store = Store.create(points_df.sparkSession, path)
    with working_table(timestamped_df, "changes") as changes_df:
        day_filter = affected_days_filter(changes_df)
        is_skewed = estimate_skew(changes_df, point_key).is_crowded
        exploded_df = changes_df.select(
            "*", explode("fields").alias("field_key", "value")
        )
        updates_df = exploded_df.select(
            "measurement", "series", "time_ns", "field_key", version_column, "value.*"
        )
        existing_df = store.read(MERGED_POINTS, updates_df.schema, day_filter)
        versions_df = union_all(
            [
                existing_df,
                updates_df.filter(~is_skewed),
                get_latest_rows(
                    updates_df.filter(is_skewed), merge_key, [version_column]
                ),
            ]
        )
        partitioned_df = versions_df.repartitionByRange(*point_key).withColumn(
            "day", utc_day("time_ns")
        )
        # Sorting by day and time first lets the write reuse the merge's sort order.
        store.stage(
            MERGED_POINTS,
            get_latest_rows(partitioned_df, ["day", *merge_key], [version_column]),
            arranged=True,
            has_day=True,
        )
        store.commit([store.replacing(MERGED_POINTS, day_filter)])
    return store.read(MERGED_POINTS, updates_df.schema)
