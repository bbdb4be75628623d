"""Common dashboard and ad hoc analysis queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from pointframe.jobs.inputs import (
    NOW,
    TEMPERATURE_TAGS,
    resolve_output_folder,
    read_raw_points,
    read_input,
    to_sensor_table,
    fill_missing_sample_times,
    with_sensor_tags,
)
from pointframe.operators import query, rollup
from pointframe.operators.points import extract_columns, filter_writable_points
from pointframe.operators.sql import query_tables
from pointframe.operators.tables import as_table
from pointframe.plans.execution import union_all
from pointframe.sources.database import create_database, query_sql, scan_measurement
from pointframe.sources.writer import write_table

LOCATION_SUMMARY_SQL = """
WITH places (location) AS (VALUES ('kelvara'), ('dorn hollow'), ('bay=7'), ('nowhere')),
warmth AS (
    SELECT "location", count(*) AS n, avg("value") AS mean
    FROM "site/temperature"
    WHERE abs("value") < double('inf')
    GROUP BY "location"
),
motion AS (
    SELECT "location", count(*) AS n, max("h_vel") AS fastest
    FROM "motion-sensor"
    WHERE abs("h_vel") < double('inf')
    GROUP BY "location"
)
SELECT location,
       coalesce(warmth.n, 0) AS n_temperatures, warmth.mean AS mean_temperature,
       coalesce(motion.n, 0) AS n_speeds, motion.fastest AS max_h_vel
FROM places LEFT JOIN warmth USING (location) LEFT JOIN motion USING (location)
"""

WARM_SAMPLES_SQL = """
SELECT sample_id, time_ns, location, host, value
FROM temperatures
WHERE location = $place
  AND value >= $lowest AND value < double('inf')
  AND time_ns > $after
  AND (coalesce(host, '') <> '') = $has_host
  AND ($area IS NULL OR region = $area)
"""

LATEST_AT_LOCATION_SQL = """
SELECT time_ns, location, value
FROM temperature
WHERE location = $location
ORDER BY time_ns DESC, value
LIMIT $n_rows
"""


def temperature_write_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    location: str = "kelvara",
    n_rows: int = 10,
) -> DataFrame:
    """Write the temperatures, then report the latest rows overall and at ``location``, plus daily means."""
    path = create_database(spark, resolve_output_folder(spark, output)).path
    samples = fill_missing_sample_times(read_input(spark, data_dir, "temperatures"))
    write_table(
        as_table(samples, TEMPERATURE_TAGS, ["value"], "time_ns"), path, "temperature"
    )

    stored = scan_measurement(spark, path, "temperature")
    tiebreakers = ["location", "value"]
    daily_means = rollup.mean_by_time(stored, "temperature", "value", "1 day", n_rows)
    reports = {
        "latest": query.latest(
            stored.select("time_ns", *tiebreakers), n_rows, tiebreakers
        ),
        "latest_at_location": query_sql(
            spark,
            path,
            LATEST_AT_LOCATION_SQL,
            {"location": location, "n_rows": n_rows},
        ),
        "daily_mean": daily_means.select("time_ns", col("mean_value").alias("value")),
    }
    combined = union_all(
        [report.withColumn("report", lit(name)) for name, report in reports.items()]
    )
    report_window = Window.partitionBy("report").orderBy(
        query.time_sort_order(combined, True, tiebreakers)
    )
    return combined.select(
        "report",
        row_number().over(report_window).alias("row_no"),
        "time_ns",
        *tiebreakers,
    )


def scan_measurement_since(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2025-03-12 06:00",
) -> DataFrame:
    """Write all sensor readings, then read those at or after ``since``, pruning earlier days from the scan."""
    path = create_database(spark, resolve_output_folder(spark, output)).path
    write_table(
        to_sensor_table(read_input(spark, data_dir, "sensor_readings"), data_dir),
        path,
        "sensor",
    )
    return scan_measurement(spark, path, "sensor", since).drop("time")


def sql_over_measurements(
    spark: SparkSession, data_dir: str, sql: str = LOCATION_SUMMARY_SQL
) -> DataFrame:
    """Run ``sql`` against the ``"site/temperature"`` and ``"motion-sensor"`` measurements."""

    def read_motion(session: SparkSession) -> DataFrame:
        return with_sensor_tags(
            read_input(session, data_dir, "sensor_readings"), data_dir, "location"
        )

    def read_temperatures(session: SparkSession) -> DataFrame:
        return read_input(session, data_dir, "temperatures")

    return query_tables(
        spark,
        {"site/temperature": read_temperatures, "motion-sensor": read_motion},
        sql,
    )


def sql_with_parameters(
    spark: SparkSession,
    data_dir: str,
    place: str = "dorn hollow",
    lowest: float = 21.5,
    after: int = 1_741_392_000_000_000_000,
    has_host: bool = True,
    area: str | None = None,
) -> DataFrame:
    """Run a parameterized query for one location's temperature samples at or above ``lowest``."""
    params = {
        "place": place,
        "lowest": lowest,
        "after": after,
        "has_host": has_host,
        "area": area,
    }
    table_loaders = {
        "temperatures": lambda session: read_input(session, data_dir, "temperatures")
    }
    return query_tables(spark, table_loaders, WARM_SAMPLES_SQL, params)


def filter_equals(
    spark: SparkSession, data_dir: str, region: str = "upland"
) -> DataFrame:
    """Return the CPU load of active machines in ``region``, read directly from the raw points."""
    points = filter_writable_points(read_raw_points(spark, data_dir))
    active_points = query.filter_points(
        points, "machine", {"region": region}, {"isActive": True}
    )
    extracted = extract_columns(
        active_points, ["host"], {"cpu_load": "float"}, strict=False
    )
    return extracted.select("point_id", "host", "cpu_load", "time_ns")


def filter_recent(
    spark: SparkSession, data_dir: str, lookback: str = "1 hour", now: str = NOW
) -> DataFrame:
    """Return the unit statistics within the ``lookback`` window ending at ``now``."""
    stats = read_input(spark, data_dir, "unit_stats").drop("received_at")
    return query.filter_recent(stats, lookback, now)


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tag combinations in the temperature samples."""
    return query.distinct_keys(
        read_input(spark, data_dir, "temperatures"), TEMPERATURE_TAGS
    )


def sort_by_time(
    spark: SparkSession, data_dir: str, descending: bool = True
) -> DataFrame:
    """Sort all sensor readings by time and add row numbers."""
    columns = ["reading_id", "sensor_id", "time_ns", "h_vel"]
    readings = read_input(spark, data_dir, "sensor_readings").select(columns)
    ordered = query.sort_by_time(
        readings, descending, ["sensor_id", "reading_id"], numbered=True
    )
    return ordered.select("row_no", *columns)


def latest(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return the latest ``n_rows`` readings across all sensors."""
    readings = read_input(spark, data_dir, "sensor_readings").drop("received_at")
    return query.latest(readings, n_rows, ties=["sensor_id", "reading_id"])
