"""Time-series ingest, query and export as PySpark DataFrame jobs.

See ``pointframe.model`` for the two data representations these functions operate on: points and tables.
"""

from pointframe.operators.batching import (
    assign_chunks,
    batch_lines,
    batch_with_units,
    pack_lines,
)
from pointframe.operators.encode import encode_lines, encode_table
from pointframe.operators.parse import (
    audit_round_trip,
    malformed,
    parse_lines,
    well_formed,
)
from pointframe.operators.points import (
    clean_points,
    count_points,
    default_tags,
    describe_points,
    edit_fields,
    edit_tags,
    extract_columns,
    from_entry_lists,
    order_tags,
    point_values,
    rename_measurements,
    with_measurement,
)
from pointframe.operators.query import (
    distinct_keys,
    filter_equals,
    filter_points,
    filter_recent,
    latest,
    sort_by_time,
)
from pointframe.operators.replies import (
    failure_reasons,
    response_rejects,
    retry_decisions,
    unsent_lines,
)
from pointframe.operators.results import (
    Naming,
    chunk_points,
    coerce_by_role,
    map_batches,
    result_points,
    row_maps,
)
from pointframe.operators.rollup import (
    bucket_aggregate,
    bucket_selectors,
    fill_buckets,
    mean_by_time,
)
from pointframe.operators.schema import atomic_write, infer_columns, partial_write
from pointframe.operators.series import (
    asof_join,
    find_gaps,
    last_values,
    moving_window,
    rate_of_change,
)
from pointframe.operators.tables import as_table, table_points, to_points, to_table
from pointframe.operators.times import date_bin, to_precision, with_time
from pointframe.session import get_session
from pointframe.sources.columnar import open_tables, read_arrow, save_tables
from pointframe.sources.database import (
    Database,
    compact_files,
    create_database,
    query_sql,
    scan_measurement,
)
from pointframe.sources.line_files import read_lines, split_bodies, write_lines
from pointframe.sources.maintenance import (
    compare_databases,
    downsample,
    downsample_with_sql,
    expire_rows,
    export_database,
    restore_database,
    upsert_points,
)
from pointframe.sources.push import Reply, Request, dead_letters, push_batches
from pointframe.sources.remote import extract_remote, run_requests, time_slices
from pointframe.sources.store import WriteConflictError, WriteId
from pointframe.sources.transports import FlightFetcher, HttpSender
from pointframe.sources.writer import (
    ingest_files,
    ingest_lines,
    replace_table,
    replay_rejects,
    write_points,
    write_table,
)
from pointframe.streaming.lines import read_line_stream, stream_export, stream_ingest
from pointframe.streaming.push import read_dead_letters, stream_push
from pointframe.streaming.rollups import FinalBuckets, stream_downsample, stream_rollup

__all__ = [
    "Database",
    "FinalBuckets",
    "FlightFetcher",
    "HttpSender",
    "Naming",
    "Reply",
    "Request",
    "WriteConflictError",
    "WriteId",
    "as_table",
    "asof_join",
    "assign_chunks",
    "atomic_write",
    "audit_round_trip",
    "batch_lines",
    "batch_with_units",
    "bucket_aggregate",
    "bucket_selectors",
    "chunk_points",
    "clean_points",
    "coerce_by_role",
    "compact_files",
    "compare_databases",
    "count_points",
    "create_database",
    "date_bin",
    "dead_letters",
    "default_tags",
    "describe_points",
    "distinct_keys",
    "downsample",
    "downsample_with_sql",
    "edit_fields",
    "edit_tags",
    "encode_lines",
    "encode_table",
    "expire_rows",
    "export_database",
    "extract_columns",
    "extract_remote",
    "failure_reasons",
    "fill_buckets",
    "filter_equals",
    "filter_points",
    "filter_recent",
    "find_gaps",
    "from_entry_lists",
    "get_session",
    "infer_columns",
    "ingest_files",
    "ingest_lines",
    "last_values",
    "latest",
    "malformed",
    "map_batches",
    "mean_by_time",
    "moving_window",
    "open_tables",
    "order_tags",
    "pack_lines",
    "parse_lines",
    "partial_write",
    "point_values",
    "push_batches",
    "query_sql",
    "rate_of_change",
    "read_arrow",
    "read_dead_letters",
    "read_line_stream",
    "read_lines",
    "rename_measurements",
    "replace_table",
    "replay_rejects",
    "response_rejects",
    "restore_database",
    "result_points",
    "retry_decisions",
    "row_maps",
    "run_requests",
    "save_tables",
    "scan_measurement",
    "sort_by_time",
    "split_bodies",
    "stream_downsample",
    "stream_export",
    "stream_ingest",
    "stream_push",
    "stream_rollup",
    "table_points",
    "time_slices",
    "to_points",
    "to_precision",
    "to_table",
    "unsent_lines",
    "upsert_points",
    "well_formed",
    "with_measurement",
    "with_time",
    "write_lines",
    "write_points",
    "write_table",
]
