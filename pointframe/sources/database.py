"""Database storage: one typed Parquet table per measurement, partitioned by day, plus column types and rejected records::

    tables/write=5f0c.../database=main/table=sensor/day=2025-03-01/part-00000.parquet
    columns/write=5f0c.../database=main/part-00000.parquet
    rejects/write=5f0c.../database=main/part-00000.parquet

A directory can hold other databases alongside the main one, each addressed as ``<directory>/database=<name>``.
"""

import re
import threading
from collections import Counter
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    get,
    isnotnull,
    lit,
    lower,
    map_concat,
    map_from_entries,
    raise_error,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)
from pyspark.sql.types import StructField, StructType

from pointframe.filesystem import safe_folder_name, safe_folder_name_column
from pointframe.functions.line_format import (
    escape_measurement,
    escape_name,
    append_timestamp,
)
from pointframe.functions.points import clean_fields, clean_tags
from pointframe.functions.time import (
    DAY,
    EARLIEST_NS,
    LATEST_NS,
    Instant,
    as_timestamp,
    instant_ns,
    iso_day,
    utc_day,
)
from pointframe.functions.values import has_text, quoted
from pointframe.model import (
    COLUMNS_SCHEMA,
    POINT_SCHEMA,
    ROLE_KEY,
    SLOT_BY_COLUMN_TYPE,
    TAG,
    TIME_COLUMNS,
    TIMESTAMP,
    declared_type,
    role_for,
    role_of,
)
from pointframe.operators.encode import encode_lines
from pointframe.operators.results import UNIT_KEY
from pointframe.operators.schema import VALIDATION_COLUMNS
from pointframe.operators.sql import Parameter, TableSource, query_tables
from pointframe.operators.tables import rename_by_position, point_maps_sql, select_sql
from pointframe.plans.execution import (
    evaluate_once,
    single_partition_if_tiny,
    run_concurrently,
    create_local_dataframe,
)
from pointframe.plans.joins import lookup_join
from pointframe.sources.slots import (
    StoredColumn,
    assign_slots,
    named_map_sql,
    stored_column_sql,
    slot_lists_sql,
    slot_text,
    slots_schema,
    used_slots,
    with_slots,
)
from pointframe.sources.store import StagedChange, DayFilter, Store, Table, every_day

TABLES = Table("tables", ("database", "table", "day"))
COLUMNS = Table("columns", ("database",))
REJECTS = Table("rejects", ("database",))
TABLE_KEY = ("database", "measurement")
COLUMN_KEY = (*TABLE_KEY, "column_name")

# The day partition of a stored row, exposed to SQL only when the query references it.
DAY_COLUMN = "_day"

_MAIN, _EVERY_DATABASE = "main", "*"
_ROW_SCHEMA = (
    "database string, day date, measurement string, time_ns bigint, time timestamp"
)
_STORED_COLUMNS_SCHEMA = f"database string, {COLUMNS_SCHEMA}, slot string"
_REJECT_SCHEMA = ", ".join(
    [POINT_SCHEMA, *(f"{name} string" for name in VALIDATION_COLUMNS)]
)


def database_path(root: str, name: str | None) -> str:
    """Return a database's path under ``root``, or a wildcard path for reading all databases if ``name`` is None."""
    return (
        f"{root}/database={_EVERY_DATABASE if name is None else safe_folder_name(name)}"
    )


class Database(Store):
    """A snapshot of a database's measurements, taken when it was opened or last committed to."""

    def __init__(self, spark: SparkSession, path: str, create: bool = False):
        root, suffix, name = re.fullmatch(
            r"(.*?)(/database=([^/]+))?", str(path or ""), re.DOTALL
        ).groups("")
        super().__init__(spark, root, create)
        self.name, self.path = name or _MAIN, self.path + suffix
        # Measurements staged concurrently write their column metadata to the same directory.
        self._adding_columns = threading.Lock()

    def own(self, table: Table, measurement: str | None = None) -> Table:
        """Scope a table to this database's partition, or to one of its measurements."""
        return table._replace(
            within=(
                [self.name]
                if measurement is None
                else [self.name, safe_folder_name(measurement)]
            )
        )

    def stored_columns(self) -> DataFrame:
        """Return the ``database``, ``measurement``, ``column_name``, ``column_type`` and ``slot`` of every tag and field."""
        return single_partition_if_tiny(
            self.read(self.own(COLUMNS), _STORED_COLUMNS_SCHEMA)
        ).distinct()

    def columns(self) -> DataFrame:
        """Return the type of every tag and field registered so far."""
        return self.stored_columns().drop("database", "slot")

    def rejects(self, origin: str | None = None) -> DataFrame:
        """Return the lines and points rejected on write, each with its rejection reason.

        Rejected records retain all input columns. Declare the required ones as DDL in ``origin`` to skip schema inference.
        """
        partitions = self.parts(self.own(REJECTS))
        return self.read_parts(
            partitions,
            (
                None
                if partitions and origin is None
                else _join_ddl(origin, _REJECT_SCHEMA)
            ),
        )

    def scan(
        self,
        measurement: str,
        since: Instant | None = None,
        until: Instant | None = None,
        origin: str = "",
        missing_ok: bool = False,
    ) -> DataFrame:
        """Read a measurement's rows in the range ``[since, until)``, with columns sorted by name.

        Day partitions outside the range are pruned. ``origin`` is a DDL string declaring which
        origin (row provenance) columns to include.
        """
        columns = self.layouts(col("measurement") == measurement).get(measurement)
        if not (columns or missing_ok):
            raise LookupError(f"{self.path} has no measurement {measurement!r}")
        return self.view(
            measurement, columns or {}, time_range(since, until), origin=origin
        )

    def layouts(self, predicate: Column) -> dict[str, dict[str, StoredColumn]]:
        """Collect the ``stored_columns`` matching ``predicate``, keyed by measurement and column name."""
        layouts = {}
        columns_df = self.read(self.own(COLUMNS), _STORED_COLUMNS_SCHEMA)
        for _, measurement, name, *column in columns_df.filter(predicate).collect():
            layouts.setdefault(measurement, {})[name] = StoredColumn(*column)
        return layouts

    def view(
        self,
        measurement: str,
        columns: Mapping[str, StoredColumn],
        times: range | None = None,
        days: DayFilter = every_day,
        origin: str = "",
        exact_time: bool = False,
        with_day: bool = False,
    ) -> DataFrame:
        """Read a measurement's rows, mapping slots to the names in ``columns``; see ``scan`` and ``query_sql``."""
        slots = dict.fromkeys(column.slot for column in columns.values())
        stored_df = self._rows(measurement, slots, origin, times, days)
        projections = [
            (name, stored_column_sql(name, c), {ROLE_KEY: role_for(c.column_type)})
            for name, c in columns.items()
        ]
        projections += [
            (name, f"origin.{quoted(name)}", {}) for name in _ddl_column_names(origin)
        ]
        projections.append(("time_ns", "time_ns", {ROLE_KEY: TIMESTAMP}))
        if exact_time:
            projections.append(
                ("time", "time_ns", {ROLE_KEY: TIMESTAMP, UNIT_KEY: "ns"})
            )
        else:
            projections.append(("time", "time", {ROLE_KEY: TIMESTAMP}))
        if with_day and DAY_COLUMN not in columns:
            projections.append((DAY_COLUMN, "day", {}))
        return select_sql(
            stored_df, sorted(projections, key=lambda projection: projection[0])
        )

    def rows(self, origin: str = "") -> DataFrame:
        """Return only the origin columns (declared in DDL), ``measurement`` and ``time_ns`` for all stored rows."""
        return self._rows(None, (), origin).select(
            *["origin.*"] * bool(origin), "measurement", "time_ns"
        )

    def points(self, origin: str = "", since: Instant | None = None) -> DataFrame:
        """Read all measurements as points in a single scan, including the origin columns declared in DDL."""
        columns_df = self.stored_columns()
        slots = used_slots(columns_df)
        entries = collect_list(struct("slot", "column_name"))
        names_df = (
            columns_df.filter(isnotnull("slot"))
            .groupBy(*TABLE_KEY)
            .agg(map_from_entries(entries).alias("names"))
        )
        names_df = names_df.withColumn("names", F.expr(slot_lists_sql("names")))
        stored_df = lookup_join(
            self._rows(None, slots, origin, time_range(since, None)),
            names_df,
            TABLE_KEY,
        )

        def build_map(map_name: str) -> Column:
            slot_map = F.expr(named_map_sql(map_name, filter(None, slots), "names"))
            merged_map = (
                map_concat(slot_map, coalesce(f"more_{map_name}", create_map()))
                if None in slots
                else slot_map
            )
            return merged_map.alias(map_name)

        return stored_df.select(
            *["origin.*"] * bool(origin),
            "measurement",
            build_map("tags"),
            build_map("fields"),
            "time_ns",
        )

    def lines(self, since: Instant | None = None, precision: str = "ns") -> DataFrame:
        """Encode every row of all measurements as a canonical ``line`` in a single scan.

        This is equivalent to encoding ``points`` but several times faster: keys are sorted and
        escaped once per measurement, and no maps are built unless there are overflow columns.
        """
        columns_df = self.stored_columns()
        slots = used_slots(columns_df)
        if not slots or None in slots:
            return encode_lines(self.points(since=since), precision).select("line")
        label_entry = struct(
            "slot", concat(lit(","), escape_name("column_name"), lit("="))
        )
        slot_index = (
            (array_position(lit(slots), col("slot")) - 1).cast("int").alias("place")
        )
        column = struct("column_name", slot_index)
        is_tag = col("column_type") == TAG
        layouts_df = columns_df.groupBy(*TABLE_KEY).agg(
            escape_measurement("measurement").alias("name"),
            sort_array(collect_list(when(is_tag, column)))["place"].alias("tags"),
            sort_array(collect_list(when(~is_tag, column)))["place"].alias("fields"),
            map_from_entries(collect_list(label_entry)).alias("labels"),
        )
        layouts_df = layouts_df.withColumn("labels", F.expr(slot_lists_sql("labels")))
        stored_df = lookup_join(
            self._rows(None, slots, "", time_range(since, None)), layouts_df, TABLE_KEY
        )

        def concat_pairs(indices_col: str) -> Column:
            return concat_ws(
                "", transform(indices_col, lambda index: get("texts", index))
            )

        formatted_df = stored_df.withColumn(
            "texts", array(*(slot_text(slot, "labels") for slot in slots))
        )
        encoded_df = evaluate_once(
            formatted_df, tags=concat_pairs("tags"), fields=concat_pairs("fields")
        )
        line_prefix = concat("name", "tags", lit(" "), substr("fields", lit(2)))
        valid_df = encoded_df.filter(has_text("measurement") & has_text("fields"))
        return evaluate_once(
            valid_df, line=append_timestamp(line_prefix, "time_ns", precision)
        ).select("line")

    def declare(
        self, measurement: str, column_types: Mapping[str, str]
    ) -> StagedChange:
        """Declare a measurement's column types before any data is written."""
        return self._stage_layout(
            measurement,
            assign_slots(column_types, self._layout_for(measurement, column_types)),
        )

    def stage_columns(self, new_columns_df: DataFrame) -> StagedChange:
        """Stage new ``stored_columns`` rows. A concurrent write may commit identical rows first, but not conflicting ones."""
        initial_partitions = self.parts(COLUMNS)
        with self._adding_columns:
            self.stage(COLUMNS, new_columns_df, arranged=True)
        staged_partitions = self.staged_parts(COLUMNS)

        def has_no_conflicts() -> bool:
            if (current_partitions := self.parts(COLUMNS)) == initial_partitions:
                return True
            combined_df = self.read_parts(
                current_partitions + staged_partitions, _STORED_COLUMNS_SCHEMA
            ).distinct()
            key_counts = (
                combined_df.dropna(subset=key).groupBy(*TABLE_KEY, key).count()
                for key in ("column_name", "slot")
            )
            return all(
                counts_df.filter("count > 1").isEmpty() for counts_df in key_counts
            )

        return StagedChange(still_fits=has_no_conflicts if staged_partitions else None)

    def stage_measurement(
        self, measurement: str, df: DataFrame, retained_df: DataFrame | None = None
    ) -> StagedChange:
        """Stage cleaned, timestamped rows for a measurement, plus any existing rows a rewrite preserves (``retained_df``)."""
        if not measurement:
            raise ValueError("a measurement needs a name")
        positional_df, columns = rename_by_position(df)
        if any(
            c.name in TIME_COLUMNS and role_of(c) != TIMESTAMP for c in columns.values()
        ):
            raise ValueError("only the time can be named time or time_ns")
        column_types = {
            c.name: column_type
            for c in columns.values()
            if (column_type := declared_type(role_of(c)))
        }
        existing_columns = self._layout_for(measurement, column_types)
        new_columns = assign_slots(column_types, existing_columns)
        output_df = _to_slot_layout(
            positional_df, columns, existing_columns | new_columns
        ).withColumn("measurement", lit(measurement))
        output_df = (
            output_df
            if retained_df is None
            else output_df.unionByName(retained_df, allowMissingColumns=True)
        )
        write_rows = partial(self.stage, self.own(TABLES, measurement), output_df)
        return run_concurrently(
            self.spark,
            [partial(self._stage_layout, measurement, new_columns), write_rows],
        )[0]

    def stage_range(
        self, measurement: str, times: range | None, df: DataFrame | None = None
    ) -> list[StagedChange]:
        """Stage an overwrite of a measurement's rows in ``times`` (all rows if None). Without ``df``, delete them."""
        table = self.own(TABLES, measurement)
        retained_df = None
        unaligned_bounds = (
            [bound for bound in (times.start, times.stop) if bound % DAY]
            if times
            else []
        )
        if partial_days := unaligned_bounds and self.parts(
            table, set(map(iso_day, unaligned_bounds)).__contains__
        ):
            retained_df = self.read_parts(partial_days).filter(
                ~col("time_ns").between(times[0], times[-1])
            )
        changes = [self.replacing(table, _day_filter_for_range(times))]
        if df is not None:
            changes.append(self.stage_measurement(measurement, df, retained_df))
        elif retained_df is not None:
            self.stage(table, retained_df)
        return changes

    def stage_compaction(self) -> StagedChange:
        """Stage compaction of the day partitions and rejects that span multiple writes into a few large files."""
        partitions = self.parts(self.own(TABLES))
        reject_partitions = self.parts(self.own(REJECTS))
        write_counts = Counter(partition.split("/", 2)[2] for partition in partitions)
        if fragmented := [
            partition
            for partition in partitions
            if write_counts[partition.split("/", 2)[2]] > 1
        ]:
            partition_cols = {
                "table": safe_folder_name_column(col("measurement")),
                "day": utc_day("time_ns"),
            }
            rebalanced_df = (
                self.read_parts(fragmented)
                .withColumns(partition_cols)
                .hint("rebalance", *partition_cols)
            )
            self.stage(self.own(TABLES), rebalanced_df, arranged=True)
        if len(reject_partitions) > 1:
            self.stage(self.own(REJECTS), self.read_parts(reject_partitions))
            fragmented += reject_partitions
        return self.superseding(fragmented)

    def _rows(
        self,
        measurement: str | None,
        slots: Collection[str | None],
        origin: str,
        times: range | None = None,
        days: DayFilter = every_day,
    ) -> DataFrame:
        in_range = _day_filter_for_range(times)
        schema = _join_ddl(
            _ROW_SCHEMA, origin and f"origin struct<{origin}>", *slots_schema(slots)
        )
        df = self.read(
            self.own(TABLES, measurement),
            schema,
            lambda day: days(day) and in_range(day),
        )
        return df.filter(col("time_ns").between(times[0], times[-1])) if times else df

    def _layout_for(
        self, measurement: str, column_names: Collection[str]
    ) -> dict[str, StoredColumn]:
        """Collect only the columns that have a slot or are in ``column_names``, as there may be many others."""
        is_relevant = isnotnull("slot") | col("column_name").isin(*column_names)
        return self.layouts((col("measurement") == measurement) & is_relevant).get(
            measurement, {}
        )

    def _stage_layout(
        self, measurement: str, new_columns: Mapping[str, StoredColumn]
    ) -> StagedChange:
        rows = [
            (self.name, measurement, name, *column)
            for name, column in new_columns.items()
        ]
        if not rows:
            return StagedChange()
        return self.stage_columns(
            create_local_dataframe(self.spark, rows, _STORED_COLUMNS_SCHEMA).coalesce(1)
        )


def time_range(since: Instant | None, until: Instant | None) -> range | None:
    """Return ``[since, until)`` in nanoseconds, clamped to the storable range, or None if both bounds are None."""
    if since is None and until is None:
        return None
    start_ns = EARLIEST_NS if since is None else max(instant_ns(since), EARLIEST_NS)
    return range(
        start_ns,
        LATEST_NS + 1 if until is None else min(instant_ns(until), LATEST_NS + 1),
    )


def _day_filter_for_range(times: range | None) -> DayFilter:
    if times is None:
        return every_day
    return lambda day: bool(times) and iso_day(times[0]) <= day <= iso_day(times[-1])


def _join_ddl(*columns: str | None) -> str:
    return ", ".join(filter(None, columns))


def _ddl_column_names(ddl: str) -> list[str]:
    return StructType.fromDDL(ddl).names if ddl else []


def _to_slot_layout(
    positional_df: DataFrame,
    columns: Mapping[str, StructField],
    layout: Mapping[str, StoredColumn],
) -> DataFrame:
    """Convert ``rename_by_position`` output to the storage layout. Columns without a role go into the ``origin`` struct."""
    projections, origin, overflow = {}, [], []
    for positional_name, column in columns.items():
        if column.name == "time_ns":
            projections |= {
                "time_ns": col(positional_name),
                "time": as_timestamp(positional_name),
            }
        elif role_of(column) is None:
            origin.append(col(positional_name).alias(column.name, metadata={}))
        elif column.name in layout and (slot := layout[column.name].slot):
            projections[slot] = col(positional_name)
        elif column.name in layout:
            overflow.append((positional_name, column.name, role_of(column)))
    if origin:
        projections["origin"] = struct(*origin)
    if overflow:
        positional_df = positional_df.selectExpr("*", *point_maps_sql(overflow))
        projections |= {"more_tags": clean_tags(), "more_fields": clean_fields()}
    return positional_df.select(
        *(expr.alias(name) for name, expr in projections.items())
    )


def create_database(
    spark: SparkSession, path: str, column_types_df: DataFrame | None = None
) -> Database:
    """Create a database if it does not exist, and register any new columns from ``column_types_df``."""
    database = Database.create(spark, path)
    if column_types_df is not None:
        existing_df = database.stored_columns()
        declared_df = single_partition_if_tiny(column_types_df).withColumn(
            "database", lit(database.name)
        )
        type_error = raise_error(
            concat_ws(" ", lit("unknown column type"), "column_type")
        )
        validated_type = when(
            col("column_type").isin(*SLOT_BY_COLUMN_TYPE), col("column_type")
        ).otherwise(type_error)
        deduplicated_df = declared_df.groupBy(*COLUMN_KEY).agg(
            F.min(validated_type).alias("column_type")
        )
        new_columns_df = with_slots(
            deduplicated_df.join(existing_df, list(COLUMN_KEY), "anti"),
            existing_df,
            TABLE_KEY,
        )
        database.commit([database.stage_columns(new_columns_df)])
    return database


def scan_measurement(
    spark: SparkSession,
    path: str,
    measurement: str,
    since: Instant | None = None,
    until: Instant | None = None,
) -> DataFrame:
    """Read a stored measurement as a table; see ``Database.scan``."""
    return Database(spark, path).scan(measurement, since, until)


def query_sql(
    spark: SparkSession,
    path: str,
    sql: str,
    params: Mapping[str, Parameter] | None = None,
    since: Instant | None = None,
    until: Instant | None = None,
    exact_time: bool = False,
) -> DataFrame:
    """Run SQL over a database's measurements, with named parameters; see ``query_tables``.

    The ``time`` column is integer nanoseconds if ``exact_time`` is set, and a microsecond timestamp
    otherwise. ``since`` and ``until`` restrict the query to a time range and prune day partitions
    outside it. A SQL predicate on the ``_day`` date column also prunes partitions.
    """
    database = Database(spark, path)
    # Open only the measurements whose names appear in the query text.
    normalized_sql, normalized_name = (
        lower(upper(translate(text, '"`', "")))
        for text in (lit(sql), col("measurement"))
    )
    layouts = database.layouts(normalized_sql.contains(normalized_name))
    with_day = DAY_COLUMN in re.findall(r"\w+", sql)
    options = {
        "times": time_range(since, until),
        "exact_time": exact_time,
        "with_day": with_day,
    }

    def make_source(measurement: str) -> TableSource:
        return lambda session: database.in_session(session).view(
            measurement, layouts[measurement], **options
        )

    return query_tables(
        spark,
        {measurement: make_source(measurement) for measurement in layouts},
        sql,
        params,
        exact_time,
    )


def compact_files(spark: SparkSession, path: str) -> None:
    """Compact the small files left by frequent writes, such as streaming micro-batches. The data is unchanged."""
    database = Database(spark, path)
    database.commit([database.stage_compaction()])
