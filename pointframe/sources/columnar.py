"""Load Arrow results with differing schemas, preserving column roles and nanosecond precision.

Tasks convert each result into *chunks*: rows with a fixed Spark schema that each hold up to a few
thousand result rows in columnar form. Values are transferred as whole Arrow arrays, not individually.
An unreadable result produces a single chunk with only an ``error_message``.
"""

import base64
import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    concat,
    explode,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    size,
    substring,
    to_json,
    transform,
    when,
    zeroifnull,
)

from pointframe.filesystem import HadoopFolder
from pointframe.functions.time import (
    EARLIEST_NS,
    LATEST_NS,
    MILLISECOND,
    NANOS_PER_UNIT,
)
from pointframe.functions.values import lookup_values
from pointframe.model import (
    ROLE_KEY,
    SLOT_TYPES,
    TIMESTAMP,
    reserve_unique_name,
    declared_type,
)
from pointframe.operators.results import (
    SLOT_BY_STORAGE_TYPE,
    UNIT_KEY,
    Naming,
    chunk_keys,
    classify_result_column,
)
from pointframe.operators.tables import select_sql
from pointframe.plans.execution import run_concurrently, repartition_if_small
from pointframe.plans.expand import expand_rows
from pointframe.plans.joins import lookup_join
from pointframe.plans.scratch import materialize, save
from pointframe.sources.files import FileListing

ROWS_PER_CHUNK = 2_048
# Maximum number of columns per type in a saved table. Additional values go into an overflow array.
COLUMNS_PER_TYPE = 128

_CHUNK_SCHEMA = """
    error_message string, first_row_no bigint, n_rows int,
    columns array<struct<
        name: string, role: string, stored_as: string, declared: string, part: string,
        n_nulls: bigint, f: array<double>, i: array<bigint>, s: array<string>, b: array<boolean>>>
"""


@dataclass(frozen=True)
class SavedResults:
    """The output of ``save_tables``. ``chunks`` is its materialized input, reusable without decoding again."""

    rows: DataFrame
    layouts: DataFrame
    unreadable: DataFrame
    chunks: DataFrame | None = None

    def table(self, layout: str) -> DataFrame:
        """Return a layout's rows with their original column names and roles. Names that collide in Spark get a suffix."""
        layout_row = self.layouts.filter(col("layout") == layout).first()
        if layout_row is None:
            raise LookupError(f"no result has the layout {layout!r}")
        used_names = set()
        slot_counts = Counter()
        projections = []
        for column_meta in layout_row.headings:
            slot = SLOT_BY_STORAGE_TYPE[column_meta.stored_as]
            metadata = {} if column_meta.role is None else {ROLE_KEY: column_meta.role}
            if column_meta.stored_as == TIMESTAMP or column_meta.part == "time":
                metadata[UNIT_KEY] = "ns"
            overflow_index = slot_counts[slot] - COLUMNS_PER_TYPE
            value = (
                f"{slot}{slot_counts[slot]}"
                if overflow_index < 0
                else f"more_{slot}[{overflow_index}]"
            )
            projections.append(
                (reserve_unique_name(column_meta.name, used_names), value, metadata)
            )
            slot_counts[slot] += 1
        return select_sql(self.rows.filter(col("layout") == layout), projections)

    def read_back(self) -> DataFrame:
        """Return the saved rows of all layouts as single-row chunks."""
        saved_cols = set(self.rows.columns)

        def build_slot_array(slot: str) -> Column:
            slot_array = array(
                *(
                    name
                    for index in range(COLUMNS_PER_TYPE)
                    if (name := f"{slot}{index}") in saved_cols
                )
            )
            return (
                concat(slot_array, f"more_{slot}")
                if f"more_{slot}" in saved_cols
                else slot_array
            )

        def with_values(column_meta: Column) -> Column:
            column = column_meta
            for slot, data_type in SLOT_TYPES.items():
                value = get(f"_{slot}", column_meta["place"]).cast(data_type)
                column = column.withField(
                    slot, when(column_meta["slot"] == slot, array(value))
                )
            return column

        def with_slot_position(column_meta: Column, index: Column) -> Column:
            preceding = F.filter(
                F.slice("headings", 1, index),
                lambda other: _storage_slot(other) == _storage_slot(column_meta),
            )
            return column_meta.withField("slot", _storage_slot(column_meta)).withField(
                "place", size(preceding)
            )

        joined_df = lookup_join(
            self.rows,
            self.layouts.withColumn(
                "headings", transform("headings", with_slot_position)
            ),
            "layout",
        )
        return (
            joined_df.withColumns(
                {f"_{slot}": build_slot_array(slot) for slot in SLOT_TYPES}
            )
            .select(
                "source.*",
                lit(1).alias("n_rows"),
                transform("headings", with_values).alias("columns"),
            )
            .withColumnRenamed("row_no", "first_row_no")
        )


def read_arrow(spark: SparkSession, path: str, naming: Naming = Naming()) -> DataFrame:
    """Read each ``file`` under a path (Arrow IPC stream or file format) into chunks. Empty files are unreadable."""
    return decode_payloads(FileListing(spark, path).contents(), "content", naming)


def decode_payloads(
    payloads_df: DataFrame, column: str = "payload", naming: Naming = Naming()
) -> DataFrame:
    """Decode a column of Arrow IPC payloads into chunks, dropping the payload column."""

    def read_payload(row: dict) -> pa.Table:
        payload = row[column] or b""
        open_reader = (
            pa.ipc.open_file if payload.startswith(b"ARROW1") else pa.ipc.open_stream
        )
        return open_reader(payload).read_all()

    return load_chunks(payloads_df, read_payload, [column], naming)


def load_chunks(
    df: DataFrame,
    load_table: Callable[[dict], pa.Table],
    consumed_cols: Sequence[str],
    naming: Naming,
) -> DataFrame:
    """Call ``load_table`` for each row and split the resulting Arrow table into chunks.

    A row's optional ``measurement_column`` is an additional name for the measurement column in its table.
    """

    def generate_chunks(row: dict) -> Iterator[tuple]:
        measurement_cols = (
            *naming.measurement_columns,
            *filter(None, [row.get("measurement_column")]),
        )
        try:
            table = load_table(row)
            table.validate(full=True)
            column_metas = [
                _column_metadata(
                    field, naming._replace(measurement_columns=measurement_cols)
                )
                for field in table.schema
            ]
        except (pa.ArrowException, OSError, ValueError) as error:
            yield (f"{type(error).__name__}: {error}", None, None, None), 0
            return
        for offset in range(0, max(table.num_rows, 1), ROWS_PER_CHUNK):
            chunk = table.slice(offset, ROWS_PER_CHUNK)
            columns = [
                column_meta
                | {"n_nulls": values.null_count}
                | _to_slot_arrays(values.combine_chunks(), column_meta)
                for column_meta, values in zip(column_metas, chunk.columns, strict=True)
            ]
            yield (None, offset + 1, chunk.num_rows, columns), chunk.nbytes

    return repartition_if_small(
        expand_rows(df, generate_chunks, _CHUNK_SCHEMA, consumed_cols, _to_array),
        sized_like=df,
    )


def _column_metadata(field: pa.Field, naming: Naming) -> dict:
    raw_role = (field.metadata or {}).get(naming.role_key.encode())
    role = (
        None if raw_role is None else raw_role.decode().removeprefix(naming.role_prefix)
    )
    storage_type = _storage_type(field.type)
    return {
        "name": field.name,
        "role": role,
        "stored_as": storage_type,
        "declared": declared_type(role),
        "part": classify_result_column(field.name, role, storage_type, naming),
    }


def _storage_type(data_type: pa.DataType) -> str:
    types = pa.types
    if types.is_dictionary(data_type):
        return _storage_type(data_type.value_type)
    if data_type in (pa.string(), pa.large_string(), pa.string_view()):
        return "string"
    if types.is_integer(data_type):
        return "integer"
    if types.is_floating(data_type) or types.is_decimal(data_type):
        return "float"
    if types.is_boolean(data_type):
        return "boolean"
    if (
        types.is_timestamp(data_type)
        or types.is_date(data_type)
        or types.is_time(data_type)
    ):
        return TIMESTAMP
    return "other"


def _to_slot_arrays(values: pa.Array, column_meta: dict) -> dict[str, pa.Array]:
    """Return a column's values keyed by slot name. Nested values are encoded as JSON, and bytes as base64."""
    storage_type = column_meta["stored_as"]
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if storage_type == TIMESTAMP or column_meta["part"] == "time":
        return _to_nanoseconds(values)
    if storage_type == "other":
        values = pa.array(
            [
                None if value is None else _as_text(value)
                for value in values.to_pylist()
            ],
            pa.string(),
        )
    return {SLOT_BY_STORAGE_TYPE[storage_type]: values}


def _as_text(value: object) -> str:
    if isinstance(value, list | dict):
        return json.dumps(
            value, ensure_ascii=False, separators=(",", ":"), default=_as_text
        )
    return base64.b64encode(value).decode() if isinstance(value, bytes) else str(value)


def _to_nanoseconds(times: pa.Array) -> dict[str, pa.Array]:
    """Convert times to int64 nanoseconds, treating integer input as milliseconds.

    On overflow, timezone-aware timestamps are clamped to the valid range; other times become exact strings.
    """
    if pa.types.is_date(times.type):
        times = times.cast(pa.timestamp("ms"))
    elif pa.types.is_time(times.type):
        times = times.cast(pa.time64("ns"))
    scale = (
        MILLISECOND
        if pa.types.is_integer(times.type)
        else NANOS_PER_UNIT[times.type.unit]
    )
    ticks = times.cast(pa.int64(), safe=False)
    in_range = pc.and_(
        pc.greater_equal(ticks, -(-EARLIEST_NS // scale)),
        pc.less_equal(ticks, LATEST_NS // scale),
    )
    if getattr(times.type, "tz", None) or not in_range.false_count:
        return {
            "i": pc.if_else(
                in_range,
                pc.multiply(ticks, scale),
                pc.if_else(pc.less(ticks, 0), EARLIEST_NS, LATEST_NS),
            )
        }
    nanos_text = pc.binary_join_element_wise(
        ticks.cast(pa.string()), str(scale)[1:], ""
    )
    return {
        "i": pc.if_else(in_range, pc.multiply(ticks, scale), None),
        "s": pc.if_else(in_range, None, nanos_text),
    }


def _to_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    """Build the Arrow array for a chunk column, concatenating nested arrays without per-element conversion."""
    if not pa.types.is_list(data_type):
        return pa.array(values, data_type)
    element_type = data_type.value_type
    non_null_values = [value for value in values if value is not None]
    if pa.types.is_struct(element_type):
        items = [item for value in non_null_values for item in value]
        field_arrays = [
            _to_array([item.get(field.name) for item in items], field.type)
            for field in element_type
        ]
        flattened = pa.StructArray.from_arrays(field_arrays, fields=list(element_type))
    else:
        typed_arrays = (
            (
                value
                if value.type == element_type
                else value.cast(element_type, safe=False)
            )
            for value in non_null_values
        )
        flattened = pa.concat_arrays([pa.array([], element_type), *typed_arrays])
    offsets = accumulate(
        (0 if value is None else len(value) for value in values), initial=0
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flattened, data_type)


def unreadable_payloads(chunks_df: DataFrame) -> DataFrame:
    """Return the files or payloads that could not be read, with their error messages."""
    return chunks_df.filter(isnotnull("error_message")).select(
        *chunk_keys(chunks_df), "error_message"
    )


def profile_columns(chunks_df: DataFrame) -> DataFrame:
    """Profile each payload column's role, type, row and null counts and time range. Unreadable payloads get ``column_no`` 0."""
    column = col("column")
    timestamps = when(column["stored_as"] == TIMESTAMP, column["i"])
    return (
        chunks_df.select("*", posexplode_outer("columns").alias("position", "column"))
        .filter(isnotnull("position") | isnotnull("error_message"))
        .groupBy(
            *chunk_keys(chunks_df),
            zeroifnull(col("position") + 1).alias("column_no"),
            column["name"].alias("column_name"),
            column["role"].alias("column_role"),
            column["stored_as"].alias("stored_as"),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(column["n_nulls"]).alias("n_nulls"),
            F.min(array_min(timestamps)).alias("min_time_ns"),
            F.max(array_max(timestamps)).alias("max_time_ns"),
        )
    )


def save_tables(chunks_df: DataFrame, path: str) -> SavedResults:
    """Write one typed Parquet table per layout (distinct list of columns), all in a single job.

    ``<path>/tables/layout=<id>`` holds the values in columns numbered by type, such as ``f0``, and
    ``<path>/layouts`` holds their names and roles. Unreadable payloads are listed in ``<path>/quarantine``.
    Times are stored as integer nanoseconds. The output directory must be new or empty.
    """
    spark = chunks_df.sparkSession
    column_metas = transform("columns", lambda c: c.dropFields("n_nulls", *SLOT_TYPES))
    HadoopFolder(spark, path).require_empty()
    materialized_df = materialize(
        chunks_df.withColumn(
            "layout", substring(sha2(to_json(column_metas), 256), 1, 24)
        ),
        "chunks",
    )
    valid_df = materialized_df.filter(size("columns") > 0)
    all_chunks_df = materialized_df.drop("layout")
    writes = [
        partial(
            save,
            _typed_rows(valid_df, chunk_keys(all_chunks_df)),
            f"{path}/tables",
            ["layout"],
        ),
        partial(
            save,
            valid_df.select("layout", column_metas.alias("headings")).distinct(),
            f"{path}/layouts",
        ),
        partial(save, unreadable_payloads(all_chunks_df), f"{path}/quarantine"),
    ]
    return SavedResults(*run_concurrently(spark, writes), all_chunks_df)


def open_tables(spark: SparkSession, path: str) -> SavedResults:
    """Open the tables that ``save_tables`` wrote to a directory. At least one must contain rows."""
    return SavedResults(
        *(
            spark.read.parquet(f"{path}/{subdir}")
            for subdir in ("tables", "layouts", "quarantine")
        )
    )


def _storage_slot(column_meta: Column) -> Column:
    return lookup_values(column_meta["stored_as"], SLOT_BY_STORAGE_TYPE)


def _typed_rows(chunks_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode chunks into result rows with a ``layout``, a ``source`` and value columns named by type and position."""

    def select_slot_arrays(slot: str) -> Column:
        return F.filter("columns", lambda column: _storage_slot(column) == slot)[
            slot
        ].alias(f"_{slot}")

    by_type_df = chunks_df.select(
        "layout",
        *key_cols,
        "first_row_no",
        "n_rows",
        *map(select_slot_arrays, SLOT_TYPES),
    )
    widths = by_type_df.select(
        *(F.max(size(f"_{slot}")) for slot in SLOT_TYPES)
    ).first()
    value_exprs = []
    for slot, width in zip(SLOT_TYPES, widths, strict=True):
        value_exprs += [
            f"get(get(_{slot}, {index}), _at) AS {slot}{index}"
            for index in range(min(width or 0, COLUMNS_PER_TYPE))
        ]
        if (width or 0) > COLUMNS_PER_TYPE:
            overflow_expr = f"slice(_{slot}, {COLUMNS_PER_TYPE + 1}, {width})"
            value_exprs.append(
                f"transform({overflow_expr}, _column -> get(_column, _at)) AS more_{slot}"
            )
    rebalanced_df = by_type_df.filter("n_rows > 0").hint("rebalance", "layout")
    exploded_df = rebalanced_df.withColumn(
        "_at", explode(sequence(lit(0), col("n_rows") - 1))
    )
    return exploded_df.selectExpr(
        "layout",
        f"struct({', '.join([*key_cols, 'first_row_no + _at AS row_no'])}) AS source",
        *value_exprs,
    )
