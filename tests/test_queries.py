"""Tests for SQL queries, filters and ordering over stored measurements."""

import pytest
from pyspark.errors import AnalysisException

import pointframe as pf
from pointframe.functions.time import MINUTE, instant_ns
from tests.helpers import (
    make_points,
    collect_points,
    get_physical_plan,
    sorted_rows,
    sorted_values,
)

STATS = [(20, 24.5, 45.0), (10, 28.0, 40.3), (0, 20.5, 49.0)]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    path = pf.create_database(spark, str(tmp_path_factory.mktemp("database"))).path
    now = instant_ns()
    stat_rows = [*STATS, (90, 0.0, 0.0)]
    stats = [
        ("stat", {"unit": "t"}, {"avg": a, "max": m}, now - age * MINUTE)
        for age, a, m in stat_rows
    ]
    readings = [("west", 55.15, 1), ("north", 60.0, 2), ("o'east", 1.0, 2)]
    temperatures = [
        ("site/temp-1", {"location": location}, {"value": v}, time)
        for location, v, time in readings
    ]
    case_variants = [("Rig", {}, {"v": 1}, 0), ("rig", {}, {"v": 2}, 0)]
    pf.write_points(make_points(spark, *stats, *temperatures, *case_variants), path)
    return path


@pytest.fixture
def temperature(spark, database):
    return pf.scan_measurement(spark, database, "site/temp-1")


@pytest.mark.parametrize("width", ["'5 minutes'", "INTERVAL '5 minutes'"])
def test_rollup_query_result_converts_to_points(spark, database, width):
    sql = f"""
        SELECT date_bin({width}, "time") AS bucket, AVG("avg") AS mean, MAX("max") AS top FROM "stat"
        WHERE "time" >= now() - interval '1 hour' GROUP BY bucket ORDER BY bucket;"""
    points = collect_points(pf.result_points(pf.query_sql(spark, database, sql)))
    assert [(fields["mean"], fields["top"]) for _, _, fields, _ in points] == [
        stat[1:] for stat in STATS
    ]
    assert all(fields["bucket"] % (5 * MINUTE) == 0 for _, _, fields, _ in points)


def test_identifiers_are_case_insensitive_unless_ambiguous(spark, database):
    assert pf.query_sql(spark, database, "SELECT UNIT FROM Stat").count() == 4
    assert sorted_rows(
        pf.query_sql(
            spark, database, 'SELECT a.v, b.v FROM "Rig" a JOIN "rig" b USING (time)'
        )
    ) == [(1, 2)]


def test_time_range_prunes_files_and_result_uses_caller_session(spark, database):
    result = pf.query_sql(spark, database, "SELECT * FROM stat", until="2000-01-01")
    assert (
        result.inputFiles() == [] and result.isEmpty() and result.sparkSession is spark
    )


def test_select_star_preserves_column_roles(spark, database):
    result = pf.query_sql(
        spark, database, 'SELECT * FROM "site/temp-1" ORDER BY time_ns LIMIT 1'
    )
    assert collect_points(pf.result_points(result)) == [
        (None, {"location": "west"}, {"value": 55.15}, 1)
    ]


def test_inline_values(spark, database):
    sql = "SELECT name FROM (VALUES ('Alice', 4.56), ('Bob', 8.1)) AS data(name, value) GROUP BY name"
    assert sorted_values(pf.query_sql(spark, database, sql), "name") == ["Alice", "Bob"]


def test_parameter_binding_prevents_sql_injection(spark, database):
    sql = """SELECT value, '$kept' -- it's $not one\nFROM "site/temp-1" WHERE location = $place AND :none IS NULL"""
    assert sorted_rows(
        pf.query_sql(spark, database, sql, {"place": "o'east", "none": None})
    ) == [(1.0, "$kept")]
    for payload in ("' OR ''='", "\\' OR 1=1 --", "${env:HOME}"):
        assert pf.query_sql(
            spark, database, sql, {"place": payload, "none": None}
        ).isEmpty()
        assert sorted_rows(
            pf.query_sql(spark, database, "SELECT $text", {"text": payload})
        ) == [(payload,)]
    with pytest.raises(TypeError, match="unsupported type list"):
        pf.query_sql(spark, database, sql, {"place": ["west"], "none": None})


def test_failed_queries_do_not_leak_session_state(spark, database):
    with pytest.raises(ValueError, match="empty"):
        pf.query_sql(spark, database, " ")
    for sql in (
        "SELEC 1",
        'SELECT "absent" FROM stat',
        "SELECT * FROM absent",
        "SELECT $unbound",
    ):
        with pytest.raises(AnalysisException):
            pf.query_sql(spark, database, sql)
    assert pf.query_sql(spark, database, "SELECT * FROM stat").count() == 4
    assert (
        not spark.catalog.tableExists("stat")
        and spark.sql('SELECT "text"').first()[0] == "text"
    )


def test_filters_use_predicate_pushdown(temperature):
    filtered = pf.filter_recent(
        pf.filter_equals(temperature, {"location": "north"}), 8, now=10
    )
    assert sorted_values(filtered, "value") == [60.0]
    assert "EqualTo(t0,north)" in get_physical_plan(
        filtered
    ) and "GreaterThanOrEqual(time_ns,2)" in get_physical_plan(filtered)
    assert pf.filter_equals(temperature, {"location": "North"}).isEmpty()
    with pytest.raises(LookupError, match="absent"):
        pf.filter_equals(temperature, {"absent": 1})


def test_order_by_time_breaks_ties_by_tags(temperature):
    assert [row.location for row in pf.sort_by_time(temperature).collect()] == [
        "west",
        "north",
        "o'east",
    ]
    assert [row.location for row in pf.latest(temperature, 2).collect()] == [
        "north",
        "o'east",
    ]
    assert "TakeOrderedAndProject" in get_physical_plan(pf.latest(temperature, 2))
    assert pf.distinct_keys(temperature.union(temperature)).count() == 3


def test_mean_by_time_sorts_descending_and_omits_empty_buckets(temperature):
    assert [
        tuple(row) for row in pf.mean_by_time(temperature, "t", "value", 1).collect()
    ] == [
        ("t", 2, 30.5),
        ("t", 1, 55.15),
    ]
    assert sorted_values(
        pf.mean_by_time(temperature, "t", "value", 1, limit=1), "time_ns"
    ) == [2]
