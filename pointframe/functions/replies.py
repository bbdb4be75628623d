"""Column expressions for HTTP responses with ``status``, ``headers`` (key-value array) and ``body``."""

import string
from functools import cache
from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    forall,
    from_json,
    get,
    is_variant_null,
    json_object_keys,
    lit,
    lower,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    translate,
    try_variant_get,
    when,
)

from pointframe.functions.time import timestamp_ntz_to_micros
from pointframe.functions.values import (
    flooring_div,
    has_text,
    non_empty,
    sql_string_literal,
)

# Status codes that signal throttling, and the safety margin added to the Retry-After delay.
THROTTLED_STATUS_CODES = (429, 503)
RETRY_MARGIN_MS = 1_000

# Accepted Retry-After formats: seconds, or a date-time without a time zone, interpreted as UTC.
RETRY_SECONDS = r"[0-9]{1,9}"
RETRY_DATE_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"

# A response body lists rejected lines if its error contains one of these phrases. For a partial
# write, the server has stored the remaining lines.
PARTIAL_WRITE_PHRASE = "partial write of line protocol occurred"
LINE_ERROR_PHRASES = (
    PARTIAL_WRITE_PHRASE,
    "parsing failed for write_lp endpoint",
    "line protocol parsing error",
)
_ERROR_ITEM_FIELDS = ("error_message", "line_number", "original_line")

# Headers that may contain the failure reason, in priority order.
ERROR_HEADERS = ("X-Platform-Error-Code", "X-Store-Error", "X-Database-Error")

# HTTP/1.1 reason phrases. Four are pinned because newer Python versions renamed them.
_STATUS_PHRASES = {status.value: status.phrase for status in HTTPStatus} | {
    413: "Request Entity Too Large",
    414: "Request-URI Too Long",
    416: "Requested Range Not Satisfiable",
    422: "Unprocessable Entity",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_success_status() -> Column:
    """Return whether the status code is 2xx."""
    return col("status").between(200, 299)


def status_phrase() -> Column:
    """Return the HTTP reason phrase, or ``Status <code>`` for an unknown status code."""
    cases = " ".join(
        f"WHEN {code} THEN {sql_string_literal(phrase)}"
        for code, phrase in _STATUS_PHRASES.items()
    )
    return expr(f"CASE status {cases} ELSE concat('Status ', status) END")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def get_header(name: str) -> Column:
    """Return the value of the first header matching ``name``, case-insensitively."""
    matches = F.filter(
        "headers", lambda header: _ascii_lower(header["key"]) == name.lower()
    )
    return get(matches, 0)["value"]


@cache
def json_members() -> Column:
    """Extract ``message`` and ``error`` from a JSON body as strings; null for any other body."""
    content_type = get_header("content-type")
    may_be_json = ~has_text(content_type) | _ascii_lower(content_type).startswith(
        "application/json"
    )
    starts_with_object = col("body").rlike(r"\A\s*\{")
    # Spark's parser stops after the first value. Wrap the body in a one-element array to detect trailing content.
    wrapped = when(
        may_be_json & starts_with_object,
        concat(lit('{"bodies":['), "body", lit('],"ended":true}')),
    )
    schema = "bodies array<struct<message:string,error:string>>, ended boolean, _corrupt_record string"
    parsed = from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    is_fully_parsed = (
        parsed["ended"]
        & parsed["_corrupt_record"].isNull()
        & (size(json_object_keys(wrapped)) == 2)
    )
    return when(is_fully_parsed & (size(parsed["bodies"]) == 1), parsed["bodies"][0])


def contains_any_phrase(text: Column, *phrases: str) -> Column:
    """Return whether ``text`` contains any of the lowercase phrases, ignoring case; false for null."""
    return (
        lower(text)
        .rlike("|".join(rf"\Q{phrase}\E" for phrase in phrases))
        .eqNullSafe(True)
    )


@cache
def line_errors() -> Column:
    """Parse rejected lines from a JSON body's ``data`` field, either an array or a single item.

    Returns (``item_no``, ``line_number``, ``error_message``, ``original_line``) for each item with
    a message. If any item fails validation, the schema is unknown and the whole array is null.
    """
    data = from_json("body", "data variant", _STRICT_JSON_OPTIONS)["data"]
    items = when(_is_json_type(data, "OBJECT"), array(data)).otherwise(
        data.try_cast("array<variant>")
    )

    def parse_item(item: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("item_no"),
            _get_string_field(item, "line_number").try_cast("int").alias("line_number"),
            _get_string_field(item, "error_message").alias("error_message"),
            _get_string_field(item, "original_line").alias("original_line"),
        )

    def extract_errors(valid_items: Column) -> Column:
        return F.filter(
            transform(valid_items, parse_item), lambda e: e["error_message"].isNotNull()
        )

    valid_arrays = F.filter(
        array(items), lambda item_array: forall(item_array, _is_valid_error_item)
    )
    return get(transform(valid_arrays, extract_errors), 0)


def _is_json_type(value: Column, *json_types: str) -> Column:
    return (
        substring_index(schema_of_variant(value), "<", 1)
        .isin(*json_types)
        .eqNullSafe(True)
    )


def _get_variant_field(item: Column, name: str) -> Column:
    return try_variant_get(item, f"$.{name}", "variant")


def _get_string_field(item: Column, name: str) -> Column:
    return non_empty(try_variant_get(item, f"$.{name}", "string"))


def _is_valid_error_item(item: Column) -> Column:
    fields = item.try_cast("map<string,variant>")
    all_keys_known = forall(
        map_keys(fields), lambda name: name.isin(*_ERROR_ITEM_FIELDS)
    )
    is_flat = ~exists(
        map_values(fields), lambda value: _is_json_type(value, "OBJECT", "ARRAY")
    )
    line_number = _get_string_field(item, "line_number")
    is_integer = (
        _is_json_type(_get_variant_field(item, "line_number"), "BIGINT", "STRING")
        & line_number.rlike(r"\A[+-]?[0-9]+\z")
        & line_number.try_cast("int").isNotNull()
    )
    is_valid_object = (
        _is_json_type(item, "OBJECT")
        & all_keys_known
        & is_flat
        & (line_number.isNull() | is_integer)
    )
    return item.isNull() | is_variant_null(item) | is_valid_object


def retry_wait_ms(retry_after: Column, responded_at: Column) -> Column:
    """Return the retry delay in milliseconds, including the margin; null if Retry-After is invalid."""
    retry_at_ms, responded_at_ms = (
        flooring_div(timestamp_ntz_to_micros(timestamp), 1_000)
        for timestamp in (retry_after.try_cast("timestamp_ntz"), responded_at)
    )
    delay_ms = when(
        retry_after.rlike(rf"\A{RETRY_SECONDS}\z"),
        retry_after.try_cast("bigint") * 1_000,
    )
    delay_ms = delay_ms.when(
        retry_after.rlike(rf"\A{RETRY_DATE_TIME}\z"), retry_at_ms - responded_at_ms
    )
    return when(delay_ms < -RETRY_MARGIN_MS, 0).otherwise(delay_ms + RETRY_MARGIN_MS)
