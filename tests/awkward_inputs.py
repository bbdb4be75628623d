"""Small synthetic input tables with edge cases and data skew."""

import gzip
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointframe.jobs.inputs import SCHEMAS

SECOND = 10**9
NOW_NS = 1_741_996_800 * SECOND
NOW = datetime(2025, 3, 15)

OTHER_SCHEMAS = {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "orders": """o_orderkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": """l_orderkey bigint, l_quantity double, l_extendedprice double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
}

SAFE_TEXTS = [
    None,
    "",
    "a",
    "A",
    "a b",
    "x,y=z",
    '"q',
    "é",
    "e\u0301",
    "💧",
    "\uffee",
    "l\nf",
    "c\rr",
    "t\tb",
]
TEXTS = [
    *SAFE_TEXTS,
    "back\\slash",
    "a\\nb",
    "end\\",
    "a\\ b",
    "${env:HOME}",
    "it's",
    "upland",
]
KEYS = [
    "host",
    "Host",
    "region",
    "value",
    "isActive",
    "cpu_load",
    "id",
    "h_vel",
    "a.b",
    "`t`",
    "day",
    "write",
]
KEYS += [
    "batch_id",
    "point_id",
    "measurement",
    "tags",
    "Time",
    "k y",
    "💧",
    "\uffee",
    "${env:HOME}",
    "c0",
]
MEASUREMENTS = ["machine"] * 3 + [
    "sensor",
    "Machine",
    "app log",
    "../up",
    "_hidden",
    "a=b,c",
    "it's ${x}",
]
PLACES = ["kelvara"] * 4 + ["Kelvara", "dorn hollow", "bay=7", "", None]
UNITS = [None, None, "ns", "us", "ms", "s", "second", "microsecond", "MS", ""]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EXTREME_FLOATS = [
    0.0,
    2e23,
    1e-7,
    5e-324,
    -1.7976931348623157e308,
    1e7,
    0.001,
    123456789.125,
    2.0**-44,
]
RESPONSE_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"message":"a"} trailing',
    "{'message':'a'}",
    '{"message":{"z":1,"a":[true, null]},"error":"e"}',
    '{"message":"","error":false}',
    ' {"message":null,"error":"r\\u00e9sum\\u00e9"} ',
    '[{"message":"in a list"}]',
    '{"message":"cut","data":[{"error_message":"x"',
    '"text"',
]
LINE_ERROR_ITEMS = [
    '{"error_message":"bad","line_number":1,"original_line":"m"}',
    '{"error_message":"bad","line_number":"2","original_line":""}',
    '{"error_message":7,"line_number":3,"original_line":true}',
] * 4 + [
    "null",
    "{}",
    '"{}"',
    '{"error_message":"bad","line_number":null}',
    '{"error_message":"bad","line_number":0}',
    '{"error_message":"bad","line_number":2147483648}',
    '{"error_message":"bad","line_number":1.5}',
    '{"error_message":["bad"]}',
    '{"error_message":"bad","Line_Number":1}',
]
HEADERS = [
    ("Content-Type", value) for value in ("APPLICATION/JSON; x", "text/plain", "", None)
]
HEADERS += [
    ("Retry-After", value)
    for value in ("0", "007", "1234567890", "-1", "3\n", "", None)
]
HEADERS += [
    ("retry-after", f"2025-{suffix}")
    for suffix in ("03-15T00:00:01.9999999", "02-30T00:00:00")
]
HEADERS += [
    ("RETRY-AFTER", "2025-03-01T00:00:00"),
    ("retry-after", "2025-03-15T24:00:00"),
]
HEADERS += [("x-store-error", "full"), ("X-Platform-Error-Code", ""), (None, "x"), None]


def write_inputs(output_dir, seed=1, empty=False):
    """Write all input tables as Parquet, with no rows if ``empty``. Requires an active Spark session."""
    tables = EdgeCaseTables(seed)
    for name, ddl in (SCHEMAS | OTHER_SCHEMAS).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = (
            []
            if empty
            else [
                dict(zip(schema.names, row, strict=True))
                for row in getattr(tables, name)()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def arrow_payload(*columns, batch_rows=None):
    """Serialize (name, array, role) columns as an Arrow IPC stream."""
    fields = [
        pa.field(name, a.type, metadata=None if r is None else {"role": r})
        for name, a, r in columns
    ]
    table = pa.table([array for _, array, _ in columns], schema=pa.schema(fields))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table, batch_rows)
    return sink.getvalue().to_pybytes()


class EdgeCaseTables:
    """Seeded row generator with one method per input table."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def number(self):
        return self.rarely(self.random.randint(-40, 400) / 8, *NON_FINITE_VALUES)

    def arrival(self):
        seconds = self.pick(
            [1, 1740, 1741, 3480, 3600, 7200, 500_000, 509_400, 900_000]
        )
        return NOW - timedelta(seconds=seconds, microseconds=self.pick([0, 0, 1]))

    def time(self):
        boundary = (
            NOW_NS
            - self.pick(
                [-300, 0, 60, 120, 300, 600, 3600, 3600, 3600, 3600, 7200, 25_200]
            )
            * SECOND
        )
        random_time = NOW_NS - self.random.randrange(10 * 86_400 * SECOND)
        return self.rarely(
            self.pick([boundary, boundary, boundary - 1, boundary + 1, random_time]),
            -1500,
            0,
            -(10**18),
        )

    def redelivered(self, rows):
        return rows + self.random.sample(rows, 10) + [rows[0]] * (len(rows) // 2)

    def sensor_readings(self):
        def make_fields():
            centroid = self.pick(
                [(0, 0, 0, 0, 0, 0), (90, 0, 0, 0, 0, 0), (0, 0, 0, 90, 90, 0)]
            )
            return self.rarely(
                [(x := self.number()) and x + offset for offset in centroid],
                [math.nan] * 6,
            )

        sensor_ids = [1, 1, 1, 2, 3, -4, 99]
        return self.redelivered(
            [
                (n, self.pick(sensor_ids), self.time(), self.arrival(), *make_fields())
                for n in range(-5, 500)
            ]
        )

    def temperatures(self):
        return self.redelivered(
            [
                (
                    n,
                    self.pick(PLACES),
                    self.pick(TEXTS),
                    self.pick(TEXTS),
                    self.number(),
                )
                + (self.rarely(self.time(), None), self.arrival())
                for n in range(400)
            ]
        )

    def unit_stats(self):
        return self.redelivered(
            [
                (
                    n,
                    self.pick(PLACES),
                    self.number(),
                    self.number(),
                    self.time(),
                    self.arrival(),
                )
                for n in range(300)
            ]
        )

    def battery_readings(self):
        def make_cell_counts():
            return self.pick(
                [
                    (None, 4),
                    (1, 0),
                    (1, 7),
                    (self.random.randint(0, 9), self.pick([10, 12, None])),
                ]
            )

        return self.redelivered(
            [
                (
                    n,
                    self.pick(PLACES),
                    self.pick(TEXTS),
                    *make_cell_counts(),
                    self.number(),
                    self.arrival(),
                    self.arrival(),
                )
                for n in range(300)
            ]
        )

    def sensors(self):
        locations = {1: "kelvara", 2: "", 3: "bay=7", -4: None, 5: "dorn hollow"}
        return [
            (n, self.pick(TEXTS), self.pick(TEXTS), location)
            for n, location in locations.items()
        ]

    def tag_list(self):
        def make_tag():
            return self.rarely(
                (
                    self.rarely(self.pick(KEYS[:3] + KEYS[8:]), "", None),
                    self.pick(TEXTS),
                ),
                None,
            )

        return self.rarely(self.some(make_tag, 3), None)

    def raw_points(self):
        def make_field():
            key = self.pick(KEYS[3:])
            values = [
                self.rarely(self.number(), *EXTREME_FLOATS),
                self.pick([0, -(2**63)]),
                self.pick(TEXTS),
                True,
            ]
            first_slot = self.rarely(
                3 if key == "isActive" else len(key) % 4, 0, 1, 2, 3, 4
            )
            return self.rarely(
                (
                    self.rarely(key, "", None, "time"),
                    *[None] * first_slot,
                    *values[first_slot:],
                ),
                None,
            )

        epochs = [
            None,
            "0",
            "-0.5",
            "1.9",
            "-1500",
            "1741996800",
            "9223372036854775807.9",
            "9223372036854775808",
        ]
        rows = [
            (
                n,
                self.pick([1, 1, 1, 2, 3, 4, 5, 6, 7, 77]),
                self.rarely(self.pick(MEASUREMENTS), "", None),
            )
            + (self.tag_list(), self.rarely(self.some(make_field, 4), None))
            + (
                (epoch := self.pick(epochs)) and Decimal(epoch),
                self.pick(UNITS),
                self.arrival(),
            )
            for n in self.random.sample(range(-50_000, 50_000), 500)
        ]
        active_fields = [("isActive", None, None, None, True)]
        return [
            *rows,
            (
                60_000,
                1,
                "machine",
                [("region", "upland")],
                active_fields,
                None,
                None,
                self.arrival(),
            ),
        ]

    def line(self):
        def escape_name(text):
            return text.replace(" ", "\\ ").replace(",", "\\,")

        def make_value(key):
            default = [
                "1.50",
                "007i",
                '"a\n\\"b\\\\"',
                "true",
                "3u",
                '"m v=1\nm,t=\\" x=2"',
                "-2E3",
            ][len(key) % 7]
            extremes = [
                "1e999",
                "1e-400",
                "9223372036854775808i",
                "-9223372036854775808i",
                "9223372036854775808u",
            ]
            return self.rarely(
                "1.25" if key == "h_vel" else default,
                "5i",
                "5u",
                '""',
                '"open',
                "1.",
                "T",
                "",
                *extremes,
            )

        tag_values = ["v", "a\\ b", '"q', "x\\\\,y", "\\n\\\\t", "c\rr", "💧", "a\\=b"]
        tags = self.some(
            lambda: f",{self.pick(['host', 'Host', 'id', 'region'])}={self.pick(tag_values)}",
            2,
        )
        keys = self.random.sample(KEYS[3:], self.random.randint(1, 2))
        fields = ",".join(
            f"{escape_name(key)}={make_value(key)}"
            for key in self.rarely(keys, ["h_vel"], ["time_ns"])
        )
        time = self.rarely(
            self.pick(["", " 1741996800", " -0001"]),
            " 9223372037",
            " 1e3",
            " ",
            "\r",
            "\n",
        )
        text = (
            escape_name(self.pick(MEASUREMENTS)) + "".join(tags) + " " + fields + time
        )
        return self.rarely(
            text,
            "",
            " ",
            text[:-3],
            " " + text,
            text.replace(" ", "  "),
            text + "\n" + text,
        )

    def raw_lines(self):
        batch_sizes = {
            batch_id: 200 if batch_id == 3 else self.random.randint(1, 6)
            for batch_id in range(-2, 90)
        }
        rows = [
            (
                batch_id,
                number * 500,
                self.rarely(self.line(), None, self.line()),
                self.pick(UNITS[:9]),
                self.arrival(),
            )
            for batch_id, size in batch_sizes.items()
            for number in range(1, size + 1)
        ]
        return [(99, 1, "\ufeffm v=1", None, NOW), *self.random.sample(rows, len(rows))]

    def write_batches(self):
        names = [None, "", "plant", "Plant", "a/b"]
        return [
            (
                n,
                self.pick(PLACES),
                self.pick(names),
                [("site", "s"), *(self.tag_list() or [])],
                self.pick(names[:3]),
            )
            + (
                self.pick([None, True, False]),
                self.pick([None, 0, 60]),
                [("", "x")] if n == 2 else self.tag_list(),
            )
            + (
                self.rarely(self.some(lambda: self.pick([*KEYS, None, ""]), 9), None),
                self.arrival(),
            )
            for n in range(70)
        ]

    def write_responses(self):
        def make_body():
            error = self.pick(
                ["Partial Write of line protocol occurred!"] * 3
                + ["line protocol parsing error", "x"]
            )
            data = self.rarely(
                f"[{', '.join(self.some(lambda: self.pick(LINE_ERROR_ITEMS), 3))}]",
                *LINE_ERROR_ITEMS[:2],
                '"[]"',
            )
            return self.pick(
                [
                    self.pick(RESPONSE_BODIES),
                    *[f'{{"error": "{error}", "data": {data}}}'] * 2,
                ]
            )

        rows = [
            (batch_id, attempt, self.pick([200, 299, 400, 400, 400, 413, 429, 503]))
            + (
                self.rarely(self.some(lambda: self.pick(HEADERS), 3), None),
                make_body(),
                self.arrival(),
            )
            for batch_id in range(120)
            for attempt in self.pick([[], [1], [1], [1, 2], [2], [1, 2, 3]])
        ]
        return self.redelivered(rows)

    def line_files(self):
        def make_payload():
            text = "\n".join(self.some(self.line, 25)).encode() + self.pick(
                [b"", b"\n"]
            )
            gzipped = gzip.compress(text)
            # The edge-case payloads are intentionally corrupt.
            return self.rarely(
                self.pick([text, gzipped, gzipped * 2]),
                None,
                b"",
                gzipped[:-3],
                text + b"\xff",
            )

        return [
            (n, make_payload(), self.pick(UNITS), self.arrival()) for n in range(-3, 40)
        ]

    def columnar_batches(self):
        arrays = [
            pa.array([None, "", "a b"]),
            pa.array(["x", None, "x"]).dictionary_encode(),
            pa.array([-2.9, math.nan, None]),
            pa.array([0.5, math.inf, 7.0], pa.float32()),
            pa.array([None, 3, -4], pa.int8()),
            pa.array([2**64 - 1, 0, None], pa.uint64()),
            pa.array([True, None, False]),
            pa.array([-1, None, 1741996800], pa.timestamp("s", "+02:00")),
            pa.array([NOW_NS + 1, 5, None], pa.timestamp("ns")),
        ]
        roles = [
            None,
            None,
            None,
            "",
            "tag",
            "tag",
            "timestamp",
            "field",
            "field::decimal",
        ]
        roles += [
            f"field::{kind}"
            for kind in ("float", "integer", "uinteger", "string", "boolean")
        ]

        def make_payload():
            names = self.random.sample(
                ["measurement", "time", "Time", "a", "A", "k y", "💧"], 5
            )
            n_rows = self.rarely(3, 0)
            payload = arrow_payload(
                *((n, self.pick(arrays)[:n_rows], self.pick(roles)) for n in names),
                batch_rows=2,
            )
            return self.rarely(payload, None, b"", payload[:-20], b"not a stream")

        return [(n, make_payload(), self.arrival()) for n in range(-2, 120)]

    def query_requests(self):
        return [
            (1, "db", None, None, "SELECT 1", None, None),
            (2, "", None, "other", "", [None], ""),
        ]

    def known_columns(self):
        return [
            ("machine", "value", "float"),
            ("machine", "Host", "tag"),
            ("unused", "x", "uinteger"),
        ]

    def moment(self):
        return self.rarely(
            self.arrival(),
            None,
            datetime(1969, 12, 31, 23, 59, 59, 5),
            datetime(3353, 6, 22),
        )

    def events(self):
        return [
            (
                n // 2,
                self.moment(),
                self.pick([None, -7]),
                self.pick(TEXTS),
                self.number(),
                self.pick(TEXTS),
            )
            for n in range(60)
        ]

    def documents(self):
        texts = [
            *TEXTS,
            '\n"\n',
            'documents doc_id=1i,text="\n' * 9_000,
            "\\" * 5,
            "\ufeff \r\n",
        ]
        return [
            (n, text, self.pick(TEXTS), self.pick(TEXTS), self.pick([None, 1]))
            for n, text in enumerate(texts * 2)
        ]

    def orders(self):
        prices = [*EXTREME_FLOATS, *NON_FINITE_VALUES] * 3
        return [
            (n, self.pick(TEXTS), price, self.moment(), self.pick(TEXTS))
            for n, price in enumerate(prices)
        ]

    def lineitem(self):
        return self.redelivered(
            [
                (
                    n,
                    self.number(),
                    self.number(),
                    self.pick(TEXTS),
                    self.pick(TEXTS),
                    self.moment(),
                )
                for n in range(40)
            ]
        )
