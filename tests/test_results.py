"""Tests for query results and their column roles."""

import json
from datetime import date, time
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, size

import pointframe as pf
from pointframe.model import role_of
from pointframe.operators.results import explode_chunk_values
from pointframe.operators.tables import with_role
from pointframe.plans.execution import create_local_dataframe
from pointframe.sources.columnar import (
    COLUMNS_PER_TYPE,
    ROWS_PER_CHUNK,
    decode_payloads,
    profile_columns,
)
from tests.awkward_inputs import arrow_payload
from tests.helpers import count_jobs, collect_points, sorted_rows, sorted_values


def make_table_with_roles(spark, **columns):
    return spark.range(1).select(
        *(with_role(expr(sql), name, role) for name, (sql, role) in columns.items())
    )


def decode_arrow_columns(spark, *columns, naming=pf.Naming()):
    return decode_payloads(
        create_local_dataframe(spark, [(arrow_payload(*columns),)], "payload binary"),
        naming=naming,
    )


def test_result_points_maps_columns_by_role(spark):
    table = make_table_with_roles(
        spark,
        measurement=("'host'", "field::string"),
        time=("123456", None),
        place=("'west'", "tag"),
        nowhere=("string(NULL)", "tag"),
        count=("2.9D", "field::uinteger"),
        missing=("bigint(NULL)", "field::integer"),
        mean=("1.5D", None),
        since=("timestamp_seconds(2)", None),
        note=("'left out'", "comment"),
    )
    fields = {"count": 2, "missing": None, "mean": 1.5, "since": 2_000_000_000}
    assert collect_points(pf.result_points(table)) == [
        ("host", {"place": "west"}, fields, 123_456_000_000)
    ]


def test_time_ns_takes_precedence_and_timestamp_coercion_is_idempotent(spark):
    table = make_table_with_roles(
        spark, time_ns=("1500L", "timestamp"), time=("timestamp_micros(1)", "timestamp")
    )
    assert sorted_values(pf.result_points(table), "time_ns") == [1500]
    millis_df = make_table_with_roles(spark, seen=("45678", "timestamp"))
    assert sorted_values(
        pf.result_points(pf.coerce_by_role(pf.coerce_by_role(millis_df))), "time_ns"
    ) == [45678000000]


def test_coerce_by_role_casts_numbers_and_leaves_incompatible_types_unchanged(spark):
    table = make_table_with_roles(
        spark,
        a=("-1.9D", "field::integer"),
        b=("3", "field::float"),
        c=("'1'", "field::integer"),
        d=("1.1D", "field::string"),
        e=("'true'", "field::boolean"),
        f=("array(1)", None),
    )
    coerced = pf.coerce_by_role(table)
    assert repr(tuple(coerced.first())) == repr((-1, 3.0, "1", 1.1, "true", [1]))
    assert list(map(role_of, coerced.schema)) == list(map(role_of, table.schema))
    with pytest.raises(TypeError, match="nested"):
        pf.result_points(table)


def test_row_maps_preserves_column_order_and_nulls(spark):
    table = spark.sql(
        """SELECT 'é"' AS z, string(NULL) AS a, 1e7D AS `x"y`, timestamp_micros(1) AS time"""
    )
    assert sorted_values(pf.row_maps(table), "record") == [
        '{"z":"é\\"","a":null,"x\\"y":10000000.0,"time":1000}'
    ]


def test_map_batches_exposes_roles_in_arrow_metadata(spark):
    def list_roles(batch):
        return pa.record_batch(
            {
                "role": [
                    (field.metadata or {}).get(b"role", b"").decode()
                    for field in batch.schema
                ]
            }
        )

    table = make_table_with_roles(
        spark, a=("'x'", "tag"), b=("1", "field::integer"), c=("1", None)
    )
    assert sorted_values(pf.map_batches(table, list_roles, "role string"), "role") == [
        "",
        "field::integer",
        "tag",
    ]


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        (pa.array([45678], pa.timestamp("s", "UTC")), 45678000000000),
        (pa.array([45678], pa.timestamp("us", "+02:00")), 45678000),
        (pa.array([45978], pa.timestamp("ns")), 45978),
        (pa.array([45678]), 45678000000),
        (pa.array([time(0, 2, 3, 456000)], pa.time32("ms")), 123456000000),
        (pa.array([date(1970, 1, 2)]), 86400000000000),
        (pa.array([2**40], pa.timestamp("s")), None),
    ],
)
def test_arrow_times_convert_from_source_unit_to_nanoseconds(spark, times, expected):
    assert sorted_values(
        pf.chunk_points(decode_arrow_columns(spark, ("time", times, None))), "time_ns"
    ) == [expected]


def test_decoding_supports_custom_role_naming(spark):
    naming = pf.Naming(role_prefix="store::", measurement_columns=("store::name",))
    chunks = decode_arrow_columns(
        spark,
        ("store::name", pa.array(["m"]), None),
        ("t", pa.array(["x"]), "store::tag"),
        ("v", pa.array([Decimal("1.5")]), "store::field::float"),
        ("nested", pa.array([[1]]), None),
        ("raw", pa.array([b"\0\1"]), None),
        naming=naming,
    )
    fields = {"v": 1.5, "nested": "[1]", "raw": "AAE="}
    assert collect_points(pf.chunk_points(chunks)) == [("m", {"t": "x"}, fields, None)]


def test_row_numbers_are_preserved_across_chunks(spark):
    n_rows = 2 * ROWS_PER_CHUNK + 1
    chunks = decode_arrow_columns(
        spark, ("time", pa.array(range(1, n_rows + 1), pa.timestamp("ns")), None)
    )
    assert sorted_rows(pf.chunk_points(chunks), "row_no", "time_ns") == [
        (n, n) for n in range(1, n_rows + 1)
    ]
    assert sorted_rows(profile_columns(chunks)) == [
        (1, "time", None, "timestamp", n_rows, 0, 1, n_rows)
    ]


def test_save_tables_writes_one_table_per_schema(spark, tmp_path):
    input_dir = tmp_path / "downloads"
    input_dir.mkdir()
    payload = arrow_payload(
        ("time", pa.array([7], pa.timestamp("ns")), "timestamp"),
        ("t", pa.array(["x"]), "tag"),
    )
    # The last file is deliberately truncated.
    for index, content in enumerate(
        [
            payload,
            payload,
            arrow_payload(("v", pa.array([1.5, None]), None)),
            payload[:-20],
        ]
    ):
        (input_dir / str(index)).write_bytes(content)
    (input_dir / "4").touch()
    (input_dir / "_hidden").write_bytes(payload)
    pf.save_tables(pf.read_arrow(spark, str(input_dir)), str(tmp_path / "saved"))
    saved = pf.open_tables(spark, str(tmp_path / "saved"))
    tables = {
        tuple(table.columns): table
        for table in map(saved.table, sorted_values(saved.layouts, "layout"))
    }
    assert sorted_rows(tables["v",]) == [(1.5,), (None,)]
    assert (
        collect_points(pf.result_points(tables["time", "t"]))
        == [(None, {"t": "x"}, {}, 7)] * 3
    )
    assert [file[-1] for file in sorted_values(saved.unreadable, "file")] == ["3", "4"]


def test_save_tables_job_count_does_not_grow_with_schema_count_or_width(
    spark, tmp_path
):
    def save_and_count_jobs(*widths):
        payloads = [
            (n, arrow_payload(*((f"c{i}", pa.array([i]), None) for i in range(n))))
            for n in widths
        ]
        chunks = decode_payloads(
            create_local_dataframe(spark, payloads, "width int, payload binary")
        )
        return count_jobs(
            spark, lambda: pf.save_tables(chunks, str(tmp_path / str(len(widths))))
        )

    widths = [*range(1, 30), COLUMNS_PER_TYPE + 2]
    assert save_and_count_jobs(*widths) <= save_and_count_jobs(1, 2)
    saved = pf.open_tables(spark, str(tmp_path / "30"))
    fields = [point[2] for point in collect_points(pf.chunk_points(saved.read_back()))]
    assert sorted(fields, key=len) == [{f"c{i}": i for i in range(n)} for n in widths]
    widest_layout = saved.layouts.orderBy(size("headings").desc()).first().layout
    assert sorted_rows(saved.table(widest_layout)) == [tuple(range(widths[-1]))]


def test_overflowing_timestamps_are_clamped_if_tz_aware_and_stringified_if_naive(spark):
    seconds = [2**40, -(2**40), 1]
    columns = [
        (name, pa.array(seconds, pa.timestamp("s", tz)), None)
        for name, tz in (("a", "UTC"), ("b", None))
    ]
    values = sorted(
        sorted_rows(
            explode_chunk_values(decode_arrow_columns(spark, *columns)),
            "column_no",
            "row_no",
            "i",
            "s",
        )
    )
    tz_aware = [(2**63 - 1, None), (-(2**63), None)]
    tz_naive = [(None, str(s * 10**9)) for s in seconds[:2]]
    assert [row[2:] for row in values] == [
        *tz_aware,
        (10**9, None),
        *tz_naive,
        (10**9, None),
    ]


def test_extract_remote_fetches_all_slices_and_reports_failures(spark, tmp_path):
    def fetch(query):
        if query.params["since_ns"] == 4:
            raise ConnectionError("refused")
        return pa.table(
            {
                "asked": [
                    json.dumps(
                        [query.database, query.language, query.params], sort_keys=True
                    )
                ]
            }
        )

    slices = pf.time_slices(spark, 0, 10, 4)
    saved = pf.extract_remote(
        slices, fetch, "db", "SELECT 1", str(tmp_path / "saved"), {"p": None}, "other"
    )
    table = saved.table(*sorted_values(saved.layouts, "layout"))
    recorded_queries = sorted(
        fields["asked"] for _, _, fields, _ in collect_points(pf.result_points(table))
    )
    assert list(map(json.loads, recorded_queries)) == [
        ["db", "other", {"p": None, "since_ns": 0, "until_ns": 4}],
        ["db", "other", {"p": None, "since_ns": 8, "until_ns": 10}],
    ]
    assert sorted_rows(saved.unreadable, "since_ns", "error_message") == [
        (4, "ConnectionError: refused")
    ]
