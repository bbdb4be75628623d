"""Canonical formatting for doubles: fewest digits, no exponent and at least one fractional digit."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    printf,
    regexp_replace,
    repeat,
    rpad,
    sequence,
    substr,
    substring_index,
    transform,
    when,
)

from pointframe.functions.values import ColumnOrName, as_column

# For magnitudes in this range, casting to string already produces the canonical format.
_PLAIN_FROM, _PLAIN_UNTIL = 1e-3, 1e7

# Any 15-digit decimal round-trips through a normal double, and 17 digits uniquely identify any double.
_SAFE_DIGITS, _FULL_DIGITS = 15, 17


def format_plain_float(column: ColumnOrName) -> Column:
    """Format a finite double as the shortest plain decimal that round-trips, e.g. ``30000000.0``."""
    number = as_column(column)
    magnitude = F.abs(number)
    is_plain = ((magnitude >= _PLAIN_FROM) & (magnitude < _PLAIN_UNTIL)) | (
        magnitude == 0
    )
    shortest = F.slice(_scientific_notation_candidates(magnitude), 1, 1)
    expanded = get(transform(shortest, _expand_scientific_notation), 0)
    sign = when(number < 0, "-").otherwise("")
    return when(~is_plain, concat(sign, expanded)).otherwise(number.cast("string"))


def _scientific_notation_candidates(magnitude: Column) -> Column:
    """Return strings such as ``2.000e+23`` that round-trip to ``magnitude``, shortest first.

    Older JVMs print extra digits for some doubles, so when the JVM's representation is long,
    each precision is tried with both rounding and truncation.
    """
    jvm_repr = lower(magnitude.cast("string"))
    mantissa = substring_index(jvm_repr, "e", 1)
    exponent = substring_index(jvm_repr, "e", -1)
    min_digits = when(magnitude < sys.float_info.min, 1).otherwise(_SAFE_DIGITS)

    def build_candidates(n_digits: Column) -> Column:
        rounded = printf(format_string("%%.%de", n_digits - 1), magnitude)
        return array(rounded, concat_ws("e", left(mantissa, n_digits + 1), exponent))

    candidates = flatten(
        transform(sequence(min_digits, lit(_FULL_DIGITS)), build_candidates)
    )
    exact_candidates = F.filter(
        candidates, lambda candidate: candidate.cast("double") == magnitude
    )
    return when(length(mantissa) <= min_digits + 1, array(jvm_repr)).otherwise(
        exact_candidates
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_position = substring_index(scientific, "e", -1).cast("int") + 1
    fraction = when(
        length(digits) > decimal_position, substr(digits, decimal_position + 1)
    )
    return when(
        decimal_position > 0,
        concat(rpad(digits, decimal_position, "0"), lit("."), fraction.otherwise("0")),
    ).otherwise(concat(lit("0."), repeat(lit("0"), -decimal_position), digits))
