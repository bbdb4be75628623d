"""Time series analysis jobs: rates of change, smoothing, as-of joins, spike detection and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod

from pointframe.functions.time import DAY, HOUR, instant_ns, timestamp_ntz_to_nanos
from pointframe.functions.values import all_of, has_text, is_finite, truncating_div
from pointframe.jobs.inputs import (
    resolve_output_folder,
    read_input,
    fill_missing_sample_times,
    with_sensor_tags,
)
from pointframe.operators import models
from pointframe.operators.profile import lower_median
from pointframe.operators.series import asof_join, moving_window, rate_of_change
from pointframe.plans.joins import lookup_join
from pointframe.plans.ordering import quantile_cuts
from pointframe.plans.scratch import materialize, save

MOTION_FEATURES = ("h_vel", "h_accel", "v_vel", "v_accel")


def _read_samples_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = fill_missing_sample_times(read_input(spark, data_dir, "temperatures"))
    valid_samples = samples.filter(is_finite("value") & has_text("location"))
    return valid_samples.select("sample_id", "location", "time_ns", "value")


def battery_charge_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each battery pack's hourly charge or discharge rate between consecutive reports."""
    reports = read_input(spark, data_dir, "battery_readings").filter(
        has_text("pack_id")
    )
    reports_with_time = reports.withColumn(
        "time_ns", timestamp_ntz_to_nanos("measured_at")
    )
    rates = rate_of_change(
        reports_with_time, ["pack_id"], "charge_percent", "report_id", per="1 hour"
    )
    return rates.withColumnsRenamed(
        {"change": "charge_change", "rate": "change_per_hour"}
    )


def moving_average(
    spark: SparkSession, data_dir: str, width: str = "5 minutes"
) -> DataFrame:
    """Compute each sensor's mean and maximum speed over a trailing window."""
    speeds = read_input(spark, data_dir, "sensor_readings").filter(is_finite("h_vel"))
    deduplicated = speeds.select(
        "reading_id", "sensor_id", "time_ns", "h_vel"
    ).distinct()
    boundaries = quantile_cuts(speeds, "time_ns")
    return moving_window(deduplicated, ["sensor_id"], "h_vel", width, boundaries).drop(
        "h_vel"
    )


def temperature_at_reading(
    spark: SparkSession, data_dir: str, max_age: str = "6 hours"
) -> DataFrame:
    """As-of join each motion reading to the latest temperature at its sensor's location."""
    readings = read_input(spark, data_dir, "sensor_readings").select(
        "reading_id", "sensor_id", "time_ns"
    )
    enriched = (
        with_sensor_tags(readings, data_dir, "location").drop("sensor_id").distinct()
    )
    boundaries = quantile_cuts(readings, "time_ns")
    return asof_join(
        enriched,
        _read_samples_with_location(spark, data_dir),
        ["location"],
        max_age,
        boundaries,
    ).selectExpr(
        "reading_id",
        "time_ns",
        "location",
        "match.sample_id AS sample_id",
        "match.time_ns AS sample_time_ns",
        "match.value AS temperature",
    )


def temperature_spikes(
    spark: SparkSession, data_dir: str, tolerance: float = 10.0
) -> DataFrame:
    """Return samples more than ``tolerance`` from the median for their location and hour of day."""
    hour = (
        truncating_div(pmod("time_ns", lit(DAY)), HOUR).cast("int").alias("hour_of_day")
    )
    samples = _read_samples_with_location(spark, data_dir).select(
        "sample_id", "location", hour, "value"
    )
    group_keys = ["location", "hour_of_day"]
    medians = lower_median(
        samples.distinct(), group_keys, "value", quantile_cuts(samples, "value")
    )
    samples_with_median = lookup_join(
        samples, materialize(medians, "medians"), group_keys
    )
    spikes = samples_with_median.filter(F.abs(col("value") - col("median")) > tolerance)
    return spikes.select(
        *samples.columns, col("median").alias("usual_value")
    ).distinct()


def motion_state_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, n_states: int = 4
) -> DataFrame:
    """Cluster readings into motion states, save the centroids to ``output``, and label each reading."""
    readings = read_input(spark, data_dir, "sensor_readings").filter(
        all_of(map(is_finite, MOTION_FEATURES))
    )
    deduplicated = materialize(
        readings.select("reading_id", "sensor_id", *MOTION_FEATURES).distinct(),
        "motion",
    )
    centroids = save(
        models.fit_states(deduplicated, MOTION_FEATURES, n_states),
        resolve_output_folder(spark, output),
    )
    state = models.nearest_state(centroids, MOTION_FEATURES).alias("motion_state")
    return deduplicated.select("reading_id", "sensor_id", state)


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "2025-03-13",
) -> DataFrame:
    """Fit and save each location's daily cycle on samples before ``start``, then predict the rest."""
    samples = _read_samples_with_location(spark, data_dir).distinct()
    is_training = col("time_ns") < instant_ns(start)
    fitted = models.fit_daily_cycle(samples.filter(is_training), ["location"], "value")
    cycle_models = save(fitted, resolve_output_folder(spark, output))
    return models.predict_daily_cycle(
        samples.filter(~is_training), cycle_models, ["location"]
    )


def battery_charge_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress charge on the empty-cell ratio per pack size, save the coefficients, and impute missing charges."""
    reports = (
        read_input(spark, data_dir, "battery_readings")
        .filter((col("total_cells") > 0) & isnotnull("empty_cells"))
        .selectExpr(
            "report_id",
            "total_cells",
            "empty_cells / total_cells AS share",
            "charge_percent",
        )
        .distinct()
    )
    fitted = models.fit_linear_regression(
        reports, ["total_cells"], "share", "charge_percent"
    )
    coefficients = save(fitted, resolve_output_folder(spark, output))
    return lookup_join(
        reports.filter(~is_finite("charge_percent")), coefficients, "total_cells"
    ).selectExpr(
        "report_id",
        "total_cells",
        "n_train",
        "slope",
        "intercept",
        "intercept + slope * share AS estimated_percent",
    )
