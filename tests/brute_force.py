"""Naive Python reference implementations of the line protocol and query result decoding.

They process input character by character and row by row, and share no code with the library.
"""

import gzip
import math
import re
import zlib
from decimal import Decimal

import pyarrow as pa

UNITS = {None: 1, "ns": 1, "us": 10**3, "ms": 10**6, "s": 10**9}
UNITS |= {"nanosecond": 1, "microsecond": 10**3, "millisecond": 10**6, "second": 10**9}
KINDS = ("float", "integer", "uinteger", "string", "boolean")
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_SCALARS = [
    ("integer", re.compile(r"(-?[0-9]+)i"), int),
    ("uinteger", re.compile(r"([0-9]+)u"), int),
    ("float", re.compile(r"(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)"), float),
    ("boolean", re.compile(r"(true|false)"), "true".__eq__),
]


class LineParser:
    """Parser for one line starting at an offset in the text. Raises ValueError on invalid syntax."""

    def __init__(self, text, at=0):
        self.text, self.at = text, at

    def peek(self, offset=0):
        return self.text[self.at + offset : self.at + offset + 1]

    def take(self, character):
        matched = self.peek() == character
        self.at += matched
        return matched

    def need(self, condition):
        if not condition:
            raise ValueError(self.at)

    def name(self, delimiters=" ,="):
        token = ""
        while self.peek() and self.peek() not in delimiters + "\n":
            if self.peek() == "\\" and self.peek(1) and self.peek(1) in " ,=nrt":
                token += _CONTROL_ESCAPES.get(self.peek(1), self.peek(1))
                self.at += 2
            else:
                token += self.peek()
                self.at += 1
        self.need(token)
        return token

    def value(self):
        if self.take('"'):
            chars = []
            while not self.take('"'):
                self.need(self.peek())
                self.at += self.peek() == "\\" and self.peek(1) in ("\\", '"')
                chars.append(self.peek())
                self.at += 1
            return "string", "".join(chars)
        for kind, pattern, convert in _SCALARS:
            if match := pattern.match(self.text, self.at):
                self.at = match.end()
                return kind, convert(match[1])
        raise ValueError(self.at)

    def key(self):
        key = self.name()
        self.need(self.take("="))
        return key

    def line(self):
        measurement = self.name(" ,")
        columns = []
        time = None
        while self.take(","):
            columns.append((self.key(), "tag", self.name()))
        self.need(self.take(" "))
        columns.append((self.key(), *self.value()))
        while self.take(","):
            columns.append((self.key(), *self.value()))
        if self.take(" "):
            match = re.compile("-?[0-9]+").match(self.text, self.at)
            self.need(match)
            time, self.at = int(match[0]), match.end()
        self.need(self.peek() in ("", "\n"))
        return measurement, columns, time


def fits(number):
    return -(2**63) <= number < 2**63


def parse(line, unit=None):
    """Parse a line into (measurement, [(key, type, value)], time in ns or None). Return None if malformed."""
    parser = LineParser(line)
    try:
        measurement, columns, time = parser.line()
    except ValueError:
        return None
    keys = [key for key, _, _ in columns]
    if (
        parser.peek()
        or unit not in UNITS
        or len({*keys, "time", "time_ns"}) < len(keys) + 2
    ):
        return None
    time = None if time is None else time * UNITS[unit]
    integers = [value for _, kind, value in columns if kind.endswith("integer")] + [
        time or 0
    ]
    floats = [value for _, kind, value in columns if kind == "float"]
    return (
        (measurement, columns, time)
        if all(map(fits, integers)) and all(map(math.isfinite, floats))
        else None
    )


def split(text):
    """Split file contents into line protocol lines, including empty ones."""
    lines, start = [], 0
    while start < len(text):
        parser = LineParser(text, start)
        try:
            parser.line()
            end = parser.at
        except ValueError:
            end = (text + "\n").index("\n", start)
        lines.append(text[start:end])
        start = end + 1
    return lines


def file_lines(payload):
    """Decode a plain or gzipped payload into (line_number, line, readable) tuples."""
    try:
        text = (
            gzip.decompress(payload) if payload[:2] == b"\x1f\x8b" else payload
        ).decode()
    except (TypeError, OSError, EOFError, zlib.error, UnicodeDecodeError):
        return [(0, None, False)]
    return [
        (line_number, line, True)
        for line_number, line in enumerate(split(text), start=1)
        if line
    ]


def format_float(number):
    text = format(Decimal(repr(number)), "f")
    return text if "." in text else text + ".0"


def encode(measurement, tags, fields, time=None):
    """Encode a point with Python values as a canonical line. Return None if it has no valid fields."""

    def escape_name(text, special_chars=" ,="):
        escapes = {
            control: "\\" + letter for letter, control in _CONTROL_ESCAPES.items()
        }
        return "".join(
            "\\" + c if c in special_chars else escapes.get(c, c) for c in text
        )

    def format_value(value):
        if isinstance(value, str):
            return '"' + "".join("\\" + c if c in '\\"' else c for c in value) + '"'
        if isinstance(value, bool):
            return str(value).lower()
        return f"{value}i" if isinstance(value, int) else format_float(value)

    valid_fields = {
        k: v
        for k, v in fields.items()
        if v is not None and (type(v) is not float or math.isfinite(v))
    }
    series = [
        escape_name(measurement),
        *(
            f"{escape_name(k)}={escape_name(v)}"
            for k, v in sorted(tags.items())
            if k and v
        ),
    ]
    pairs = [
        f"{escape_name(k)}={format_value(valid_fields[k])}"
        for k in sorted(valid_fields)
        if k
    ]
    return (
        f"{','.join(series)} {','.join(pairs)}" + ("" if time is None else f" {time}")
        if pairs
        else None
    )


def to_slots(value):
    """Convert a Python value to the typed slots (f, i, s, b)."""
    return tuple(
        value if type(value) is slot_type else None
        for slot_type in (float, int, str, bool)
    )


def replay(points, known_types):
    """Apply schema evolution to each (measurement, {column: type}) in order, returning (accepted, n_new_columns) for each."""
    schema, results = dict(known_types), []
    for measurement, columns in points:
        point_types = {(measurement, name): kind for name, kind in columns.items()}
        accepted = all(
            schema.get(column, kind) == kind for column, kind in point_types.items()
        )
        results.append(
            (accepted, len(point_types.keys() - schema.keys()) if accepted else 0)
        )
        if accepted:
            schema |= point_types
    return results


class ResultColumn:
    """A query result column, holding both its stored values and the values coerced according to its role."""

    def __init__(self, field, array):
        self.name = field.name
        role = (field.metadata or {}).get(b"role")
        self.role = None if role is None else role.decode()
        self.kind = next(
            (kind for kind in KINDS if self.role == f"field::{kind}"), None
        )
        arrow_type = str(
            field.type.value_type if pa.types.is_dictionary(field.type) else field.type
        )
        type_mapping = {
            "timestamp": "timestamp",
            "int": "integer",
            "bool": "boolean",
            "string": "string",
        }
        self.stored_as = next(
            (
                kind
                for substring, kind in type_mapping.items()
                if substring in arrow_type
            ),
            "float",
        )
        has_time_role = self.role == "timestamp" or (
            self.role is None and self.name == "time"
        )
        self.is_time = has_time_role and self.stored_as in ("timestamp", "integer")
        self.scale = UNITS[field.type.unit] if self.stored_as == "timestamp" else 10**6
        self.stored = (
            array.cast("int64") if self.stored_as == "timestamp" else array
        ).to_pylist()
        self.values = [
            None if value is None else self.coerce(value) for value in self.stored
        ]

    def coerce(self, value):
        if self.stored_as == "integer" and not fits(value):
            value -= 2**64
        if self.is_time or self.stored_as == "timestamp":
            return value * self.scale
        if self.stored_as in ("integer", "float") and self.kind == "float":
            return float(value)
        if (
            self.stored_as == "float"
            and self.kind in ("integer", "uinteger")
            and math.isfinite(value)
        ):
            return int(value)
        return value

    def contradicts(self, value):
        both_numeric = self.kind in KINDS[:3] and self.stored_as in KINDS[:3]
        return (
            value is not None
            and self.kind not in (None, self.stored_as)
            and not both_numeric
        )


def result_columns(payload):
    """Return the columns of an Arrow payload, or None if it is unreadable."""
    try:
        table = pa.ipc.open_stream(payload or b"").read_all()
    except (pa.ArrowException, OSError):
        return None
    return [
        ResultColumn(field, array) for field, array in zip(table.schema, table.columns)
    ]


def result_points(payload, measurement_column=None):
    """Yield (measurement, tags, fields, time) for each row of an Arrow payload."""
    columns = result_columns(payload) or []
    for row in zip(*(column.values for column in columns)):
        measurement = None
        tags = {}
        fields = {}
        time = None
        for column, value in zip(columns, row):
            if (
                column.name in ("measurement", measurement_column or None)
                and column.stored_as == "string"
            ):
                measurement = value
            elif column.is_time:
                time = value
            elif (column.role, column.stored_as) == (
                "tag",
                "string",
            ) and value is not None:
                tags[column.name] = value
            elif column.kind or column.role is None:
                fields[column.name] = value
        yield measurement, tags, fields, time
