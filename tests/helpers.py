"""Helpers for building small test inputs and comparing results."""

import io
import math
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from pointframe.model import COLUMNS_SCHEMA, POINT_SCHEMA
from pointframe.plans.execution import create_local_dataframe

_KINDS = {
    float: ("float", "f"),
    int: ("integer", "i"),
    str: ("string", "s"),
    bool: ("boolean", "b"),
}


def make_points(spark, *points):
    """Build a points DataFrame from (measurement, tags, fields[, time]) tuples, as lines 1, 2, ... of batch 1."""

    def to_field_struct(value):
        kind, slot = _KINDS.get(type(value), (None, "f"))
        return {"kind": kind, slot: value}

    rows = [
        (
            1,
            line_number,
            name,
            tags,
            {key: to_field_struct(value) for key, value in fields.items()},
            *(time or [None]),
        )
        for line_number, (name, tags, fields, *time) in enumerate(points, start=1)
    ]
    return create_local_dataframe(
        spark, rows, f"batch_id bigint, line_number bigint, {POINT_SCHEMA}"
    )


def collect_points(points_df):
    """Collect points as tuples, ordered by line number if present. The inverse of ``make_points``."""

    def get_value(field):
        return next((field[slot] for slot in "fisb" if field[slot] is not None), None)

    rows = sorted(
        points_df.collect(), key=lambda row: row.asDict().get("line_number", 0)
    )
    return [
        (
            r.measurement,
            r.tags,
            {k: get_value(v) for k, v in r.fields.items()},
            r.time_ns,
        )
        for r in rows
    ]


def make_lines(spark, *batches):
    """Build a lines DataFrame from one list per batch, numbering batches and lines from 1."""
    rows = [
        (batch_id, line_number, line)
        for batch_id, lines in enumerate(batches, start=1)
        for line_number, line in enumerate(lines, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "batch_id bigint, line_number bigint, line string"
    )


def make_columns_table(spark, column_types):
    """Build a DataFrame of column types from ``{measurement: {column: type}}``."""
    rows = (
        (measurement, *column)
        for measurement, columns in column_types.items()
        for column in columns.items()
    )
    return create_local_dataframe(spark, rows, COLUMNS_SCHEMA)


def sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def sorted_values(df, column):
    """Collect one column's values as a sorted list."""
    return [value for (value,) in sorted_rows(df, column)]


def read_input_rows(data_dir, table):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _sort_key(row):
    exact_values = [
        (v is None, v if isinstance(v, (int, str)) else repr(v))
        for v in row
        if not _is_inexact(v)
    ]
    null_mask = [v is None for v in row]
    rounded_floats = [
        math.inf if math.isnan(v) else float(f"{v:.8e}")
        for v in row
        if isinstance(v, float)
    ]
    return null_mask, exact_values, rounded_floats, repr(row)


def _is_inexact(value):
    return value is None or isinstance(value, float)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(df, expected):
    """Assert that the DataFrame has the expected rows in any order, with a tolerance for float summation order."""
    actual = sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_jobs(spark, action):
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
