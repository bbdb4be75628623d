"""Monitoring jobs for the store and the devices that write to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    when,
)

from pointframe.functions.time import DAY, HOUR, MINUTE
from pointframe.functions.values import is_finite
from pointframe.jobs.inputs import (
    MOTION_FIELDS,
    NOW,
    arrival_ns,
    read_parsed_lines,
    read_raw_points,
    read_input,
    with_sensor_tags,
)
from pointframe.operators import profile
from pointframe.operators.parse import well_formed
from pointframe.operators.points import filter_writable_points
from pointframe.operators.rollup import bucket_aggregate
from pointframe.operators.series import find_gaps, last_values

# Maps each delay class to its inclusive upper bound in nanoseconds.
DELAY_CLASSES = {"ahead": -1, "minute": MINUTE, "hour": HOUR, "day": DAY}
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and total series per measurement and day to detect a cardinality explosion."""
    points = filter_writable_points(read_raw_points(spark, data_dir))
    return profile.series_growth(points, col("received_at").cast("date"))


def tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tag cardinality to help choose a tag order and identify tags that should be fields."""
    return profile.tag_cardinality(
        filter_writable_points(read_raw_points(spark, data_dir))
    )


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall series cardinality per measurement directly from the raw lines."""
    points = well_formed(read_parsed_lines(spark, data_dir))
    estimates = profile.estimate_series(points, col("received_at").cast("date"))
    return estimates.withColumnRenamed("n_points", "n_lines")


def approx_busiest_sensors(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Return the sensors estimated to account for at least ``share`` of all readings."""
    readings = read_input(spark, data_dir, "sensor_readings")
    return profile.heavy_hitters(readings, "sensor_id", share).withColumnRenamed(
        "n_rows", "approx_rows"
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 speed per sensor model and day using mergeable sketches."""
    speeds = read_input(spark, data_dir, "sensor_readings").filter(is_finite("h_vel"))
    aggs = {
        "n_values": count("*"),
        "estimates": percentile_approx(
            "h_vel", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
        ),
    }
    daily_stats = bucket_aggregate(
        with_sensor_tags(speeds, data_dir, "model"), DAY, aggs, ["model"]
    )
    percentile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return daily_stats.select(
        "model", col("time_ns").alias("day_start_ns"), "n_values", *percentile_cols
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per day and sensor model to help size lookback windows and detect clock skew."""
    delay_cases = (
        when(col("time_ns") >= col("arrival_ns") - max_delay_ns, name)
        for name, max_delay_ns in DELAY_CLASSES.items()
    )
    sensor_counts = (
        read_input(spark, data_dir, "sensor_readings")
        .withColumn("arrival_ns", arrival_ns())
        .groupBy(
            "sensor_id",
            col("received_at").cast("date").alias("arrival_day"),
            coalesce(*delay_cases, lit("older")).alias("delay_class"),
        )
        .agg(count_distinct("reading_id").alias("n_readings"))
    )
    return (
        with_sensor_tags(sensor_counts, data_dir, "model")
        .groupBy("arrival_day", "model", "delay_class")
        .agg(F.sum("n_readings").alias("n_readings"), count("*").alias("n_sensors"))
    )


def last_value_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each field for each sensor."""
    readings = read_input(spark, data_dir, "sensor_readings")
    return last_values(readings, ["sensor_id"], MOTION_FIELDS, "reading_id")


def reporting_gaps(
    spark: SparkSession, data_dir: str, longer_than: str = "60 seconds", now: str = NOW
) -> DataFrame:
    """Find each sensor's reporting gaps that exceed ``longer_than``, including those still open at ``now``."""
    return find_gaps(
        read_input(spark, data_dir, "sensor_readings"), ["sensor_id"], longer_than, now
    )
