"""Tests for time series operators, covering boundary conditions and different range partitionings."""

import math
import random

import pytest

import pointframe as pf
from pointframe.operators.profile import lower_median
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import assert_same_rows, sorted_rows

PARTITION_BOUNDARIES = [
    [],
    [-3.0, 0.0, 0.0, 10.0, 10.0, 11.5],
    [float(time) for time in range(-30, 30)],
]


def make_random_rows(seed):
    rng = random.Random(seed)
    times = [*range(-25, 25), *[0, 10] * 10]
    return [
        (n, rng.choice(["a", "a", "b", None]), rng.choice(times), float(n % 17))
        for n in range(150)
    ]


def make_series_table(spark, rows):
    return create_local_dataframe(
        spark, rows, "id int, key string, time_ns bigint, v double"
    )


@pytest.mark.parametrize("cuts", PARTITION_BOUNDARIES)
def test_moving_window_includes_both_bounds_and_tied_timestamps(spark, cuts):
    rows, expected = make_random_rows(1), []
    for row in rows:
        window = [
            v
            for _, key, time, v in rows
            if key == row[1] and row[2] - 10 <= time <= row[2]
        ]
        expected.append((*row, len(window), sum(window) / len(window), max(window)))
    assert_same_rows(
        pf.moving_window(make_series_table(spark, rows), ["key"], "v", 10, cuts),
        expected,
    )


def test_moving_window_handles_int64_timestamp_limits_and_nan_only_windows(spark):
    rows = [
        (1, "a", -(2**63), 1.0),
        (2, "a", 0, math.nan),
        (3, "a", 2**63 - 9, 2.0),
        (4, "a", 2**63 - 1, 4.0),
    ]
    windows = pf.moving_window(make_series_table(spark, rows), ["key"], "v", 10)
    assert sorted_rows(windows, "id", "n_values", "avg_v") == [
        (1, 1, 1.0),
        (3, 1, 2.0),
        (4, 2, 3.0),
        (2, 0, None),
    ]


@pytest.mark.parametrize("cuts", PARTITION_BOUNDARIES)
def test_asof_join_matches_latest_row_within_tolerance(spark, cuts):
    left = [*make_random_rows(2), (999, "a", None, 0.0)]
    right = make_random_rows(3)[:40]
    expected = []
    for row_id, key, time, _ in left:
        candidates = [
            (t, n)
            for n, k, t, _ in right
            if key and time is not None and k == key and 0 <= time - t <= 3
        ]
        expected.append((row_id, *max(candidates, default=(None, None))))
    joined = pf.asof_join(
        make_series_table(spark, left),
        make_series_table(spark, right),
        ["key"],
        3,
        cuts,
    )
    assert_same_rows(joined.select("id", "match.time_ns", "match.id"), expected)


@pytest.mark.parametrize("cuts", PARTITION_BOUNDARIES)
def test_lower_median_is_exact(spark, cuts):
    rows = [*make_random_rows(4), (0, "even", 0, 1.0), (0, "even", 0, 2.0)]
    groups = {
        key: sorted(v for _, k, _, v in rows if k == key) for _, key, _, _ in rows
    }
    expected = [(key, values[(len(values) - 1) // 2]) for key, values in groups.items()]
    assert_same_rows(
        lower_median(make_series_table(spark, rows), ["key"], "v", cuts), expected
    )


def test_find_gaps_ignores_intervals_equal_to_threshold(spark):
    times_by_key = {"a": [-70, -10, 51, 51, 140, 200, 900], "b": [139]}
    rows = [
        (0, key, time, 0.0) for key, times in times_by_key.items() for time in times
    ]
    gaps = pf.find_gaps(make_series_table(spark, rows), ["key"], 60, now=200)
    assert sorted_rows(gaps) == [
        ("a", -10, 51, False),
        ("a", 51, 140, False),
        ("b", 139, 200, True),
    ]


def test_rate_of_change_and_last_values_use_latest_finite_version(spark):
    table = make_series_table(
        spark,
        [(1, "a", 0, 10.0), (2, "a", 4, 99.0), (3, "a", 4, 8.0), (4, "a", 4, math.inf)],
    )
    assert sorted_rows(pf.rate_of_change(table, ["key"], "v", "id", per=2)) == [
        ("a", 4, 0, -2.0, -1.0)
    ]
    assert sorted_rows(pf.last_values(table, ["key"], ["v"], "id")) == [
        ("a", "v", 4, 8.0)
    ]


def test_forward_fill_and_interpolation_are_null_without_required_neighbors(spark):
    table = make_series_table(
        spark, [(1, "a", 10, 1.0), (2, "a", 39, 5.0), (3, "a", 50, 9.0)]
    )
    filled = (
        pf.fill_buckets(table, "v", 10, 0, 50, ["key"]).orderBy("time_ns").collect()
    )
    assert [row.previous_fill for row in filled] == [None, 1.0, 1.0, 5.0, 5.0]
    assert [row.linear_fill for row in filled] == [None, 1.0, 3.0, 5.0, None]
