"""Helpers for scalar expressions: SQL quoting, lookups, empty strings, non-finite numbers and division."""

import math
import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    create_map,
    lit,
    nullif,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote a string as a SQL literal. ``$`` is escaped too, because Spark expands ``${name}`` in SQL."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def lookup_values(column: ColumnOrName, mapping: Mapping) -> Column:
    """Look up each value in a small literal map; null if the key is missing."""
    if not mapping:
        return lit(None)
    literals = (lit(item) for pair in mapping.items() for item in pair)
    return try_element_at(create_map(*literals), as_column(column))


def has_text(column: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty. Supports Parquet predicate pushdown."""
    text = as_column(column)
    return text.isNotNull() & (text != "")


def non_empty(column: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(column), lit(""))


def is_finite(column: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above every other number."""
    number = as_column(column)
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def finite(column: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    number = as_column(column)
    return when(F.abs(number) < math.inf, number)


def truncating_div(column: ColumnOrName, divisor: int) -> Column:
    """Divide integers, truncating toward zero. ``/`` would cast to double and lose precision."""
    return call_function("div", as_column(column), lit(divisor))


def flooring_div(column: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    number = as_column(column)
    return truncating_div(number, divisor) - (number % divisor < 0).cast("bigint")
