"""Tests for point editing, inspection and timestamp handling."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

import pointframe as pf
from pointframe.functions.time import duration_ns, instant_ns
from tests.helpers import make_points, collect_points, sorted_rows, sorted_values


@pytest.fixture
def point(spark):
    return make_points(
        spark,
        (
            "m",
            {"host": "a", "Host": "b"},
            {"field": 2.71, "123": 64, "some_name": None},
            5,
        ),
    )


def test_edits_add_replace_and_remove_idempotently(point):
    def apply_edits(points):
        retagged = pf.edit_tags(
            points, {"host": "c", "no": col("line_number")}, ["Host", "absent"]
        )
        return pf.edit_fields(
            retagged, {"field": "text", "at": col("time_ns") * 2}, ["123", "absent"]
        )

    expected = [
        (
            "m",
            {"host": "c", "no": "1"},
            {"field": "text", "at": 10, "some_name": None},
            5,
        )
    ]
    assert (
        collect_points(apply_edits(point))
        == collect_points(apply_edits(apply_edits(point)))
        == expected
    )


def test_edit_fields_rejects_empty_name(point):
    with pytest.raises(ValueError, match="needs a name"):
        pf.edit_fields(point, {"": 1})


def test_per_call_default_tags_replace_all_fallback_tags(point):
    assert pf.default_tags(point, {"a": "1"}, {"b": "2"}).first().tags.keys() == {
        "host",
        "Host",
        "a",
    }
    assert pf.default_tags(point, {}, {"b": "2"}).first().tags.keys() == {
        "host",
        "Host",
        "b",
    }


def test_missing_measurement_raises_unless_provided(spark):
    unnamed = make_points(spark, (None, {}, {"v": 1}))
    assert sorted_values(pf.with_measurement(unnamed, "named"), "measurement") == [
        "named"
    ]
    with pytest.raises(PySparkException, match="has no measurement"):
        pf.with_measurement(unnamed).collect()


def test_extract_columns_does_not_coerce_types(point):
    field_types = {
        "field": "float",
        "123": "integer",
        "absent": "string",
        "some_name": "boolean",
    }
    assert sorted_rows(
        pf.extract_columns(point, ["host"], field_types), "host", *field_types
    ) == [("a", 2.71, 64, None, None)]
    with pytest.raises(PySparkException, match="not of kind float"):
        pf.extract_columns(point, fields={"123": "float"}).collect()
    non_strict_df = pf.extract_columns(point, fields={"123": "float"}, strict=False)
    assert sorted_rows(non_strict_df, "123", "wrong_kind") == [(None, ["123"])]


def test_describe_points_sorts_names_and_includes_null_fields(point):
    description = pf.describe_points(point).first()
    assert (description.tag_names, description.field_names) == (
        ["Host", "host"],
        ["123", "field", "some_name"],
    )
    assert (
        description.field_kinds == ["integer", "float", None] and description.has_fields
    )


def test_points_round_trip_through_wide_table(point):
    types = {"host": "tag", "Host": "tag", "field": "float", "absent": "boolean"}
    table = pf.to_table(point, "m", types)
    assert (table.columns, sorted_rows(table)) == (
        ["time_ns", *sorted(types)],
        [(5, "b", None, 2.71, "a")],
    )
    expected = [("n", {"host": "a", "Host": "b"}, {"field": 2.71, "absent": None}, 5)]
    assert collect_points(pf.table_points(table, "n")) == expected
    assert pf.to_table(point, "other", types).isEmpty()


def test_filter_points_distinguishes_tags_from_fields_and_rejects_unknown_keys(spark):
    points = make_points(
        spark,
        ("m", {"k": "a"}, {"on": True}),
        ("m", {}, {"k": "a", "on": True}),
        ("m", {"k": "a"}, {"on": "true"}),
    )
    assert sorted_values(
        pf.filter_points(points, "m", {"k": "a"}, {"on": True}), "line_number"
    ) == [1]
    assert pf.filter_points(points, "m", {"k": "other"}).isEmpty()
    with pytest.raises(LookupError, match="never"):
        pf.filter_points(points, "m", {"never": "a"})


@pytest.mark.parametrize(
    ("source", "precision", "expected"),
    [
        ("123", "s", 123_000_000_000),
        ("1.9BD", "second", 1_000_000_000),
        ("-1.9D", "ms", -1_000_000),
        ("1655029563800123456", "ns", 1655029563800123456),
        ("double('nan')", "ns", None),
        ("9223372037", "s", None),
        ("TIMESTAMP '2022-06-12 12:26:03.800123+02:00'", "ns", 1655029563800123000),
        ("TIMESTAMP_NTZ '2025-03-09 02:30:00'", "ns", 1741487400000000000),
        ("TIMESTAMP_NTZ '1969-12-31 23:59:58.999999'", "ns", -1_000_001_000),
        ("DATE '1970-01-02'", "ns", 86_400_000_000_000),
    ],
)
def test_with_time_is_exact_regardless_of_session_time_zone(
    spark, source, precision, expected
):
    assert sorted_values(
        pf.with_time(spark.sql(f"SELECT {source} AS t"), "t", precision), "time_ns"
    ) == [expected]


def test_to_precision_truncates_and_date_bin_floors(spark):
    times = spark.sql("VALUES (-1500L), (1655029563800123456L) AS (time_ns)")
    assert sorted_rows(pf.date_bin(pf.to_precision(times, "us"), "1us")) == [
        (-1500, -1, -2000),
        (1655029563800123456, 1655029563800123, 1655029563800123000),
    ]


def test_durations_and_instants_convert_to_nanoseconds():
    assert {
        duration_ns(d)
        for d in ("5m", "5 minutes", "300s", "300000ms", timedelta(minutes=5))
    } == {300 * 10**9}
    instants = (
        10**9,
        "1970-01-01 00:00:01",
        "1970-01-01T01:00:01+01:00",
        datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC),
    )
    assert {instant_ns(instant) for instant in instants} == {10**9}
    for invalid_duration in ("", "5", "1 month", "0s", -1):
        with pytest.raises(ValueError, match="duration"):
            duration_ns(invalid_duration)
