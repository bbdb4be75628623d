"""Tests for column type inference and schema enforcement on write."""

import random

import pytest

import pointframe as pf
from pointframe.operators.sequential import replay_writes_in_order
from tests import brute_force
from tests.helpers import (
    make_columns_table,
    count_jobs,
    make_lines,
    make_points,
    sorted_rows,
)

MIXED_TYPE_LINES = [
    "home,room=Sunroom temp=96 1735545600",
    'home,room=Sunroom temp="hi" 1735545610',
    "home,room=Sunroom temp=88i 1735545620",
]


def test_infer_columns_prefers_known_types_over_first_use_regardless_of_row_order(
    spark,
):
    points = pf.parse_lines(
        make_lines(spark, ["broken", "m a=1i,b=1i"], ["m,b=x a=1,c=true"])
    ).repartition(3)
    known_columns = make_columns_table(
        spark, {"m": {"a": "float"}, "old": {"x": "tag"}}
    )
    columns = pf.infer_columns(points, known_columns)
    assert sorted_rows(
        columns,
        "measurement",
        "column_name",
        "column_type",
        "was_known",
        "n_uses",
        "has_conflicts",
    ) == [
        ("m", "a", "float", True, 2, True),
        ("m", "b", "integer", False, 2, True),
        ("m", "c", "boolean", False, 1, False),
        ("old", "x", "tag", True, 0, False),
    ]


def test_partial_write_reports_all_invalid_lines(spark):
    points = pf.parse_lines(make_lines(spark, MIXED_TYPE_LINES))
    accepted, rejects = pf.partial_write(points, pf.infer_columns(points))
    assert sorted_rows(accepted, "line_number") == [(1,)]
    assert sorted_rows(rejects, "line", "error_message") == [
        (
            MIXED_TYPE_LINES[1],
            "invalid column type for column 'temp', expected float, got string",
        ),
        (
            MIXED_TYPE_LINES[2],
            "invalid column type for column 'temp', expected float, got integer",
        ),
    ]


def test_atomic_write_reports_only_first_error_and_rejects_entire_batch(spark):
    points = pf.parse_lines(make_lines(spark, MIXED_TYPE_LINES, MIXED_TYPE_LINES[:1]))
    accepted, rejects = pf.atomic_write(points, pf.infer_columns(points))
    assert sorted_rows(accepted, "batch_id", "line_number") == [(2, 1)]
    assert sorted_rows(rejects, "batch_id", "line_number", "outcome") == [
        (1, 2, "conflict")
    ]


@pytest.mark.parametrize("shapes_per_pass", [3, 500])
def test_sequential_replay_resolves_chained_type_conflicts(spark, shapes_per_pass):
    rng = random.Random(2)
    values_by_type = {"float": 1.0, "integer": 1, "string": "s"}
    chained_schemas = [
        ("chain", {f"c{n}": "float", f"c{n + 1}": "integer"}) for n in range(9)
    ]
    key_pairs = [rng.sample("abcdef", 2) for _ in range(80)]
    random_schemas = [
        ("mixed", {key: rng.choice(list(values_by_type)) for key in keys})
        for keys in key_pairs
    ]
    schemas = chained_schemas + random_schemas + chained_schemas
    points = make_points(
        spark,
        *(
            (m, {}, {k: values_by_type[dtype] for k, dtype in s.items()})
            for m, s in schemas
        ),
    )
    known_columns = make_columns_table(spark, {"mixed": {"a": "string"}})
    replayed = replay_writes_in_order(
        points.repartition(4), known_columns, shapes_per_pass=shapes_per_pass
    )
    expected = brute_force.replay(schemas, {("mixed", "a"): "string"})
    assert [
        row[1:]
        for row in sorted_rows(replayed, "line_number", "accepted", "n_new_columns")
    ] == expected


def test_non_conflicting_keys_need_no_extra_replay_passes(spark):
    def run_replay(n_keys):
        points = make_points(
            spark,
            *(
                ("m", {}, {f"once{n}": 1.0, "v": [1, 1.0][n % 2]})
                for n in range(n_keys)
            ),
        )
        replayed = replay_writes_in_order(
            points, make_columns_table(spark, {}), shapes_per_pass=3
        )
        assert sorted_rows(
            replayed.filter("accepted").groupBy().sum("n_new_columns")
        ) == [(n_keys // 2 + 1,)]

    assert (
        count_jobs(spark, lambda: run_replay(400))
        <= count_jobs(spark, lambda: run_replay(2)) + 2
    )
