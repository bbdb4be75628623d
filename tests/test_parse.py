"""Tests for parsing line protocol into points. The malformed lines are synthetic test data."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import pointframe as pf
from tests import brute_force
from tests.helpers import (
    make_lines,
    make_points,
    collect_points,
    sorted_rows,
    sorted_values,
)


def test_field_types_are_inferred_from_literal_syntax(spark):
    line = 'host10,tag=empty name="intel",mem_total=2048,disk_free=100i,up=7u,isActive=true,e=-1.5E2 12'
    parsed = pf.parse_lines(make_lines(spark, [line]), "s")
    fields = {
        "name": "intel",
        "mem_total": 2048.0,
        "disk_free": 100,
        "up": 7,
        "isActive": True,
        "e": -150.0,
    }
    assert collect_points(parsed) == [
        ("host10", {"tag": "empty"}, fields, 12_000_000_000)
    ]
    expected_kinds = ["integer", "float", "boolean", "float", "string", "uinteger"]
    assert pf.describe_points(parsed).first().field_kinds == expected_kinds


def test_missing_timestamps_share_one_default_and_empty_lines_are_skipped(spark):
    lines = make_lines(spark, ["m v=1", "", None, 'm s="a 5"', r"m a\ 7=1"])
    assert (
        sorted_values(pf.parse_lines(lines, now="1970-01-01 00:00:01"), "time_ns")
        == [10**9] * 3
    )
    assert len(set(sorted_values(pf.parse_lines(lines), "time_ns"))) == 1


def test_malformed_lines_include_error_messages(spark):
    cases = {
        "m hAccel=,hBearing=1.0": "syntax",
        "m v=1\n": "syntax",
        "m,t=a\\ v=1": "syntax",
        "m,v=1 v=1": "twice",
        "m time=1": "named time",
        "m v=1e999": "out of range",
        "m v=9223372036854775808u": "out of range",
        "m v=1 9223372037": "64 bits",
    }
    errors = dict(
        sorted_rows(
            pf.malformed(pf.parse_lines(make_lines(spark, cases), "s")),
            "line",
            "error_message",
        )
    )
    assert errors.keys() == cases.keys()
    assert all(cases[line] in message for line, message in errors.items())


def test_very_long_strings_and_very_wide_lines(spark):
    text = 'a\\"\n' * 200_000
    points = [
        ("m", {}, {"s": text}, 0),
        ("m", {"t": "x y" * 50_000}, {f"f{n}": n for n in range(3_000)}, 0),
    ]
    lines = pf.encode_lines(make_points(spark, *points)).select("line_number", "line")
    assert collect_points(pf.parse_lines(lines)) == points


def test_parser_matches_brute_force_on_fuzzed_lines(spark):
    rng = random.Random(3)
    seed_lines = [
        r'a\ b=c,k\==v\,"w,n=\\n x=1i,s="q\"\\, y=2",b=false -5',
        "m f=-1.5e+3,u=7u,t=true 10",
    ]

    def make_mutated_line():
        chars = list(rng.choice(seed_lines))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                ["", *' ,="\\\n\r\tniue.-09é ']
            )
        return "".join(chars)

    lines = list({make_mutated_line() for _ in range(20_000)})
    for row in pf.parse_lines(make_lines(spark, lines), now=0).collect():
        expected = brute_force.parse(row.line)
        assert (row.error_message is None) == (expected is not None), row.line
        if expected:
            columns = [(key, "tag", value) for key, value in row.tags.items()]
            columns += [
                (k, v.kind, next(x for x in v[1:] if x is not None))
                for k, v in row.fields.items()
            ]
            assert (row.measurement, set(columns), row.time_ns) == (
                expected[0],
                set(expected[1]),
                expected[2] or 0,
            )


NAME_STRATEGY = st.text(
    st.characters(codec="utf-8", exclude_characters="\\"), min_size=1, max_size=6
)
INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)
FIELD_VALUE_STRATEGY = (
    st.floats(allow_nan=False, allow_infinity=False)
    | INT64_STRATEGY
    | st.booleans()
    | st.text()
)
POINT_STRATEGY = st.tuples(
    NAME_STRATEGY,
    st.dictionaries(NAME_STRATEGY.map("k{}".format), NAME_STRATEGY, max_size=3),
    st.dictionaries(
        NAME_STRATEGY.map("f{}".format), FIELD_VALUE_STRATEGY, min_size=1, max_size=3
    ),
    INT64_STRATEGY,
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(POINT_STRATEGY, min_size=40, max_size=40))
def test_points_round_trip_through_encode_and_parse(spark, points):
    lines = pf.encode_lines(make_points(spark, *points)).select("line_number", "line")
    assert collect_points(pf.parse_lines(lines)) == points


def test_round_trip_audit_detects_backslash_corruption(spark):
    tag_values = ["plain", "a\\nb", "ends\\", "a\\b"]
    points = make_points(
        spark, *(("m", {"t": value}, {"v": 1}) for value in tag_values)
    )
    audit_results = sorted_rows(pf.audit_round_trip(points), "line_number", "verdict")
    assert audit_results == [(1, "same"), (2, "altered"), (3, "malformed"), (4, "same")]
