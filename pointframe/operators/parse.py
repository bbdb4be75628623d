"""Parse line protocol into typed points using Spark's built-in regex functions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_multiply,
    when,
)

from pointframe.functions.line_format import (
    FIELDS_AND_TIME,
    NAME,
    SERIES,
    VALUE,
    read_field,
    read_tag,
    split_tag,
    unescape_name,
)
from pointframe.functions.points import has_value, key_error, sorted_entries
from pointframe.functions.time import Instant, instant_column, get_nanos_per_unit
from pointframe.functions.values import has_text
from pointframe.model import POINT_COLUMNS
from pointframe.operators.encode import encode_lines
from pointframe.plans.execution import evaluate_once

UNREADABLE_FILE_MESSAGE = "the file is broken gzip or not UTF-8 text"

# Matches only syntactically valid lines and captures the measurement and tags.
_LINE_PATTERN = rf"\A({SERIES}) {FIELDS_AND_TIME}\z"
# Match the comma-separated tokens of a valid line that may contain escaped or quoted commas.
_SERIES_TOKEN_PATTERN = r"((?:[^,\\]+|\\,?)++)"
_FIELD_TOKEN_PATTERN = rf"\G,?({NAME}={VALUE})"


def parse_lines(
    lines: DataFrame,
    precision: str | Column = "ns",
    now: Column | Instant | None = None,
) -> DataFrame:
    """Parse each ``line`` and add the point columns, skipping empty lines.

    Timestamps are interpreted in ``precision``, a single unit or a column of units. A missing
    timestamp defaults to ``now``, an instant or a column of nanoseconds. A malformed line never
    fails the job: its point columns are null and ``error_message`` gives the reason. The same
    applies to the row that ``read_lines`` emits for a file that is not ``readable``.
    """
    is_unreadable = ~col("readable") if "readable" in lines.columns else lit(False)
    df = lines.filter(has_text("line") | is_unreadable).withColumn(
        "_scale", get_nanos_per_unit(precision)
    )
    for columns in _parsing_steps():
        df = df.withColumns(columns)
    is_valid = isnull("_error")
    parsed = evaluate_once(
        df,
        measurement=when(is_valid, col("_measurement")),
        tags=when(is_valid, map_from_entries("_tags")),
        fields=when(is_valid, map_from_entries("_fields")),
        time_ns=when(is_valid, coalesce("_time", instant_column(now))),
        error_message=when(is_unreadable, UNREADABLE_FILE_MESSAGE).otherwise(
            col("_error")
        ),
    )
    return parsed.drop(
        "_scale", *(name for columns in _parsing_steps() for name in columns)
    )


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    """Return the parser's intermediate columns, grouped into steps in dependency order."""
    line = col("line")
    series = col("_series")
    rest = col("_rest")
    has_plain_fields = ~rest.contains("\\") & ~rest.contains('"')
    # If no commas or equals signs are escaped, unescape the whole series at once instead of per name.
    has_plain_series = ~series.contains(r"\,") & ~series.contains(r"\=")
    unescaped = when(series.contains("\\"), unescape_name(series)).otherwise(series)
    series_tokens = when(has_plain_series, split(unescaped, ",")).otherwise(
        regexp_extract_all(series, lit(_SERIES_TOKEN_PATTERN))
    )
    measurement = get("_series_pieces", 0)
    tag_tokens = F.slice("_series_pieces", 2, size("_series_pieces"))
    field_tokens = when(
        has_plain_fields, split(substring_index(rest, " ", 1), ",")
    ).otherwise(regexp_extract_all(rest, lit(_FIELD_TOKEN_PATTERN)))
    last_token = substring_index(line, " ", -1)
    has_timestamp = ~last_token.contains("=") & ~line.endswith('"')
    error = coalesce(
        when(isnull("_scale"), "the time unit is unknown"),
        when(isnull("_fields"), "the text does not follow the line syntax"),
        key_error(concat("_tags.key", "_fields.key")),
        when(~forall("_fields.value", has_value), "a number is out of range"),
        when(
            isnull("_time") & has_timestamp,
            "the time does not fit 64 bits of nanoseconds",
        ),
    )
    return [
        {"_series": regexp_extract(line, _LINE_PATTERN, 1)},
        {"_series_pieces": series_tokens, "_rest": substr(line, length(series) + 2)},
        {
            "_measurement": when(has_plain_series, measurement).otherwise(
                unescape_name(measurement)
            ),
            "_tags": when(has_plain_series, transform(tag_tokens, split_tag)).otherwise(
                transform(tag_tokens, read_tag)
            ),
            "_fields": transform(when(series != "", field_tokens), read_field),
            "_time": when(
                has_timestamp, try_multiply(last_token.try_cast("bigint"), "_scale")
            ),
        },
        {"_error": error},
    ]


def well_formed(parsed: DataFrame) -> DataFrame:
    """Return the rows from ``parse_lines`` that parsed successfully."""
    return parsed.filter(isnull("error_message")).drop("error_message")


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the rows from ``parse_lines`` that failed to parse, with their ``error_message``."""
    return parsed.filter(isnotnull("error_message")).drop(*POINT_COLUMNS)


def audit_round_trip(points: DataFrame) -> DataFrame:
    """Encode and re-parse each writable point, and add a ``verdict`` comparing the result to the original.

    The verdict is ``same``, ``malformed`` or ``altered``. Backslashes in names and tag values are
    not escaped, so a literal ``\\n`` in a tag is parsed back as a newline.
    """
    point_struct = struct(
        "measurement",
        sorted_entries("tags").alias("tags"),
        sorted_entries("fields").alias("fields"),
        col("time_ns").try_cast("bigint").alias("time_ns"),
    )
    encoded = encode_lines(points).withColumn("_sent", point_struct)
    reparsed = parse_lines(encoded, now=lit(None).cast("bigint"))
    verdict = (
        when(isnotnull("error_message"), "malformed")
        .when(point_struct == col("_sent"), "same")
        .otherwise("altered")
    )
    original_columns = {
        "measurement": col("_sent.measurement"),
        "tags": map_from_entries("_sent.tags"),
        "fields": map_from_entries("_sent.fields"),
        "time_ns": col("_sent.time_ns"),
    }
    return (
        reparsed.withColumn("verdict", verdict)
        .withColumns(original_columns)
        .drop("_sent")
    )
