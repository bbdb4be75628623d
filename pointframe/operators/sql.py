"""SQL over measurements. Spark parses and plans the query; this module only sets up its session and views."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pointframe.functions.values import quoted
from pointframe.model import fold_case

Parameter = str | int | float | bool | None

# Takes the query's session and returns a measurement as a DataFrame bound to that session.
TableSource = Callable[[SparkSession], DataFrame]

# date_bin('5 minutes', time) returns the epoch-aligned bucket start for a timestamp or integer nanoseconds.
_WIDTH_MICROS = (
    "unix_micros(timestamp_micros(0) + CAST(replace(width, chr(39)) AS INTERVAL))"
)
_DATE_BIN_DDL = f"""
CREATE TEMPORARY FUNCTION date_bin(width STRING, moment TIMESTAMP) RETURNS TIMESTAMP
RETURN timestamp_micros(unix_micros(moment) - pmod(unix_micros(moment), {_WIDTH_MICROS}))
"""
_EXACT_DATE_BIN_DDL = f"""
CREATE TEMPORARY FUNCTION date_bin(width STRING, moment BIGINT) RETURNS BIGINT
RETURN moment - pmod(moment, 1000 * {_WIDTH_MICROS})
"""
# Matches a string literal, quoted identifier or comment, or else the ``$`` that starts a parameter.
_PARAMETER_SCAN_PATTERN = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/)|\$(?=[A-Za-z_])""",
    re.DOTALL,
)


def validate_query(sql: str, params: Mapping[str, Parameter]) -> None:
    """Raise if the query is empty or a parameter is not a string, number, boolean or None."""
    if not sql or sql.isspace():
        raise ValueError("the query is empty")
    for name, value in params.items():
        if not isinstance(value, Parameter):
            raise TypeError(
                f"parameter {name!r} has the unsupported type {type(value).__name__}"
            )


def query_tables(
    spark: SparkSession,
    tables: Mapping[str, TableSource],
    sql: str,
    params: Mapping[str, Parameter] | None = None,
    exact_time: bool = False,
) -> DataFrame:
    """Run a SQL query against the named tables, with double-quoted identifiers enabled.

    Parameters are written ``$name`` or ``:name`` and are bound as values, never interpolated. The query
    runs in an isolated session, so it leaks no views or settings, even on failure. Identifiers are
    case-insensitive unless the query's tables have names or columns that differ only in case. ``date_bin``
    takes and returns integer nanoseconds with ``exact_time``, and timestamps otherwise.
    """
    validate_query(sql, params or {})
    session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in inherited_conf:
        session.conf.set(key, value)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.ansi.enabled", True)
    session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", True)

    # Loading a table triggers a file listing, so skip tables whose names do not appear in the query.
    normalized_sql = _normalize_identifiers(sql)
    loaded_tables = {
        name: source(session)
        for name, source in tables.items()
        if _normalize_identifiers(name) in normalized_sql
    }
    name_sets = [
        set(loaded_tables),
        *(set(table.columns) for table in loaded_tables.values()),
    ]
    if any(len(set(map(fold_case, names))) < len(names) for names in name_sets):
        session.conf.set("spark.sql.caseSensitive", True)
    for name, table in loaded_tables.items():
        table.createTempView(quoted(name))
    if "date_bin" in normalized_sql:
        session.sql(_EXACT_DATE_BIN_DDL if exact_time else _DATE_BIN_DDL)
    result_df = session.sql(
        _PARAMETER_SCAN_PATTERN.sub(lambda match: match[1] or ":", sql),
        dict(params or {}),
    )
    return _rebind_to_session(spark, result_df)


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``. A union uses its left side's session, and the optimizer prunes the empty side."""
    columns = (
        lit(None).cast(c.dataType).alias(c.name, metadata=c.metadata) for c in df.schema
    )
    return spark.range(0).limit(0).select(*columns).union(df)


def _normalize_identifiers(text: str) -> str:
    return fold_case(text).replace('"', "").replace("`", "")
