"""Tests for encoding points and tables as canonical line protocol."""

import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql.functions import array

import pointframe as pf
from pointframe.functions.floats import format_plain_float
from pointframe.plans.execution import create_local_dataframe
from tests import brute_force
from tests.helpers import make_points, sorted_rows, sorted_values

EUROPE_TAGS = {"location": "europe"}
BASIC_LINE = "h2o,location=europe level=2i"
CASES = [
    (("h2o", EUROPE_TAGS, {"level": 2}), BASIC_LINE),
    (("h2 o", EUROPE_TAGS, {"level": 2}), r"h2\ o,location=europe level=2i"),
    (("h2,o", EUROPE_TAGS, {"level": 2}), r"h2\,o,location=europe level=2i"),
    (
        ("h=2o", {"l=ocation": "e=urope"}, {"l=evel": 2}),
        r"h=2o,l\=ocation=e\=urope l\=evel=2i",
    ),
    (("a\nb", {"c\rd": "e\tf"}, {"v": 2}), r"a\nb,c\rd=e\tf v=2i"),
    (
        ("h2o", EUROPE_TAGS | {"": "x", "empty": "", "null": None}, {"level": 2}),
        BASIC_LINE,
    ),
    (
        ("h2o", EUROPE_TAGS, {"level": 2, "a": None, "b": math.nan, "c": -math.inf}),
        BASIC_LINE,
    ),
    (("h2o", EUROPE_TAGS, {"a": math.nan, "b": math.inf}), None),
    (("", EUROPE_TAGS, {"level": 2}), None),
    (("m", {}, {"s": 'esc\\ape "value"\n'}), 'm s="esc\\\\ape \\"value\\"\n"'),
    (("m", {"t": "back\\slash"}, {"s": ""}), 'm,t=back\\slash s=""'),
    (
        ("m", {}, {"power": 2.56, "level": 2, "accepted": True}),
        "m accepted=true,level=2i,power=2.56",
    ),
    (
        ("m", {"b": "1", "a b": "2", "a!": "3", "B": "4"}, {"v": 1e7}),
        r"m,B=4,a\ b=2,a!=3,b=1 v=10000000.0",
    ),
    (("m", {}, {"v": 1e-4}, 1655029563800123456), "m v=0.0001 1655029563800123456"),
]


def test_encodes_canonical_lines(spark):
    lines = pf.encode_lines(make_points(spark, *(point for point, _ in CASES)))
    expected = [
        (line_number, line)
        for line_number, (_, line) in enumerate(CASES, start=1)
        if line
    ]
    assert sorted_rows(lines, "line_number", "line") == expected


def test_floats_use_shortest_representation_without_exponent(spark):
    rng = random.Random(5)
    numbers = [
        0.0,
        -0.0,
        2e23,
        1e23,
        5e-324,
        2.82879384806159e17,
        1e7,
        9999999.999999998,
        1e-3,
    ]
    numbers += [2.0**power for power in range(-40, 80)]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 12) for _ in range(20_000)]
    numbers += [
        float(f"{rng.randint(1, 10**6)}e{rng.randint(-320, 300)}") for _ in range(5_000)
    ]
    formatted_df = create_local_dataframe(
        spark, [(x,) for x in numbers], "x double"
    ).select("x", format_plain_float("x"))
    assert [
        (x, text)
        for x, text in formatted_df.collect()
        if text != brute_force.format_float(x)
    ] == []


def test_random_doubles_round_trip_with_shortest_representation(spark):
    rng = random.Random(6)
    numbers = filter(math.isfinite, struct.unpack("20000d", rng.randbytes(160_000)))
    formatted_df = create_local_dataframe(
        spark, [(x,) for x in numbers], "x double"
    ).select("x", format_plain_float("x"))
    for x, text in formatted_df.collect():
        n_digits, min_digits = (
            len(t.replace(".", "").strip("-0"))
            for t in (text, brute_force.format_float(x))
        )
        assert (float(text), n_digits) == (x, min_digits)


@pytest.mark.parametrize(
    ("defaults", "order", "expected"),
    [
        (None, [], "host=h1,region=own"),
        (
            {"region": "given", "rack": "r1"},
            ["region", "host"],
            "region=given,host=h1,rack=r1",
        ),
        (None, ["region"], "region=own,host=h1"),
        ({"rack": "r1"}, [], "host=h1,rack=r1,region=own"),
        ({"region": "", "host": None, "rack": "r1"}, ["region"], "rack=r1"),
        (
            {"rack": "r1", "zone": "z1", "": "x", None: "y"},
            ["region", "", None, "region", "missing", "host"],
            "region=own,host=h1,rack=r1,zone=z1",
        ),
    ],
)
def test_default_tags_and_tag_order(spark, defaults, order, expected):
    points = make_points(spark, ("m", {"region": "own", "host": "h1"}, {"v": 42}))
    lines = pf.encode_lines(pf.order_tags(pf.default_tags(points, defaults), order))
    assert sorted_values(lines, "line") == [f"m,{expected} v=42i"]


def test_timestamp_rescaling_truncates_toward_zero_and_returns_null_on_overflow(spark):
    epochs = [(1, Decimal(-1500)), (2, Decimal(43658216763800123456)), (3, None)]
    df = create_local_dataframe(spark, epochs, "id int, epoch decimal(23,3)")
    points = pf.with_time(
        pf.to_points(df, "m", fields=["id"], keep=["id", "epoch"]), "epoch"
    )
    expected_ns = [
        (1, "m id=1i -1500"),
        (2, "m id=2i 43658216763800123456"),
        (3, "m id=3i"),
    ]
    assert sorted_rows(pf.encode_lines(points), "id", "line") == expected_ns
    expected_us = [(1, "m id=1i -1"), (3, "m id=3i"), (2, None)]
    assert (
        sorted_rows(pf.encode_lines(points, "microsecond"), "id", "line") == expected_us
    )
    with pytest.raises(ValueError, match="unknown time unit"):
        pf.encode_lines(points, "MS")


def test_table_and_points_encode_to_same_lines(spark):
    df = spark.sql("""
        VALUES ('a b', 1L, 2D, 3F, 33.45BD, 7Y, '"', true, TIMESTAMP '2022-06-12 10:26:03.800123Z'),
               ('', NULL, double('nan'), NULL, NULL, 1Y, NULL, NULL, NULL),
               ('x', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)
        AS (`k.ey`, long, double, float, decimal, byte, text, flag, at)""")
    mapping = {"tags": ["k.ey"], "fields": df.columns[1:-1], "time": "at"}
    expected = [
        r"m\,1 byte=1i",
        r'm\,1,k.ey=a\ b byte=7i,decimal=33.45,double=2.0,flag=true,float=3.0,long=1i,text="\""'
        " 1655029563800123000",
    ]
    assert (
        sorted_values(pf.encode_table(pf.as_table(df, **mapping), "m,1"), "line")
        == expected
    )
    assert (
        sorted_values(pf.encode_lines(pf.to_points(df, "m,1", **mapping)), "line")
        == expected
    )


def test_rejects_nested_values_and_empty_names(spark):
    df = spark.range(1)
    with pytest.raises(TypeError, match="array"):
        pf.to_points(df, "m", fields={"v": array("id")})
    with pytest.raises(ValueError, match="need a name"):
        pf.to_points(df, "m", fields={"": "id"})
    with pytest.raises(ValueError, match="needs a name"):
        pf.to_points(df, "", fields=["id"])
