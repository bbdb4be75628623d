"""Jobs that export points, tables and archives as line protocol files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    substring_index,
)

from pointframe.functions.time import datetime_wide_nanos, normalize_unit_column
from pointframe.jobs.inputs import (
    build_ingested_database,
    read_parsed_lines,
    read_raw_points,
    read_input,
    require_unused_output_folder,
)
from pointframe.model import LINE_ORDER
from pointframe.operators.encode import (
    encode_at_precisions,
    encode_lines,
    encode_table,
    canonicalize_lines,
)
from pointframe.operators.parse import (
    audit_round_trip,
    malformed,
    parse_lines,
    well_formed,
)
from pointframe.operators.points import extract_columns
from pointframe.operators.tables import as_table
from pointframe.plans.execution import run_concurrently, repartition_if_small, union_all
from pointframe.plans.scratch import materialize, save
from pointframe.sources import maintenance
from pointframe.sources.database import Database
from pointframe.sources.line_files import (
    count_row_occurrences,
    read_lines,
    read_records,
    write_lines,
)
from pointframe.sources.store import small_write_task_count

# measurement -> (tags, fields, time)
BUSINESS_TABLES = {
    "orders": (
        ["o_orderpriority", "o_orderstatus"],
        ["o_orderkey", "o_totalprice"],
        "o_orderdate",
    ),
    "lineitem": (
        ["l_linestatus", "l_returnflag"],
        ["l_orderkey", "l_extendedprice", "l_quantity"],
        "l_shipdate",
    ),
}


def export_points_to_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: str = "ns",
    gzip: bool = True,
) -> DataFrame:
    """Export all writable points as canonical line protocol files and return each point's line.

    At precisions other than nanoseconds, a point whose timestamp overflows 64 bits has a null line
    and is omitted from the files.
    """
    folder = require_unused_output_folder(spark, output)
    lines = encode_lines(read_raw_points(spark, data_dir), precision).select(
        "point_id", "line"
    )
    if small_write_task_count(lines):
        # For small inputs, materializing the lines is cheaper than planning the encoder twice.
        lines = materialize(lines, "lines")
    write_lines(lines, folder, gzip)
    return lines


def encode_lines_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each writable point at second, millisecond and microsecond precision."""
    precision_by_column = {"line_s": "s", "line_ms": "ms", "line_us": "us"}
    return encode_at_precisions(
        read_raw_points(spark, data_dir), precision_by_column
    ).select("point_id", *precision_by_column)


def export_business_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ``orders`` and ``lineitem`` as measurements in one folder and count each line's occurrences."""
    folder = require_unused_output_folder(spark, output)
    encoded_tables = []
    for measurement, (tags, fields, time_col) in BUSINESS_TABLES.items():
        df = repartition_if_small(
            read_input(spark, data_dir, measurement).select(*tags, *fields, time_col)
        )
        time_ns = datetime_wide_nanos(time_col, df.schema[time_col].dataType)
        encoded_tables.append(
            encode_table(as_table(df, tags, fields, time_ns), measurement)
        )
    write_lines(union_all(encoded_tables), folder)
    measurement_col = substring_index(substring_index("line", " ", 1), ",", 1).alias(
        "measurement"
    )
    return count_row_occurrences(read_records(spark, folder)).select(
        measurement_col, "line", "copies"
    )


def write_line_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw lines unchanged, both uncompressed and gzipped, partitioned by time unit.

    For verification, returns the archive split on every newline, with each segment's occurrence count.
    """
    folder = require_unused_output_folder(spark, output)
    unit = coalesce(normalize_unit_column("time_unit"), lit("unknown"))
    lines = read_input(spark, data_dir, "raw_lines").withColumn("unit", unit)
    gzip_by_format = {"plain": False, "gzip": True}
    run_concurrently(
        spark,
        [
            partial(write_lines, lines, f"{folder}/form={fmt}", gzip, ["unit"])
            for fmt, gzip in gzip_by_format.items()
        ],
    )
    partition_columns = (
        regexp_extract("file", rf".*/{name}=(\w+)/", 1).alias(name)
        for name in ("form", "unit")
    )
    physical_lines = read_lines(spark, folder, multiline=False)
    return count_row_occurrences(
        physical_lines.select(*partition_columns, col("line").alias("piece"))
    )


def multiline_text_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to line protocol files and read them back into a table losslessly.

    Backslashes cannot be encoded safely in tags, so affected documents are quarantined in ``set_aside``.
    """
    folder = require_unused_output_folder(spark, output)
    tags = ["lang", "source"]
    fields = {"doc_id": "integer", "n_chars": "integer", "text": "string"}
    documents = read_input(spark, data_dir, "documents")
    has_unsafe_tag = concat_ws("", *tags).contains("\\")
    lines = encode_table(
        as_table(
            repartition_if_small(documents.filter(~has_unsafe_tag)), tags, list(fields)
        ),
        "documents",
    )
    run_concurrently(
        spark,
        [
            partial(write_lines, lines, f"{folder}/lines"),
            partial(save, documents.filter(has_unsafe_tag), f"{folder}/set_aside"),
        ],
    )
    points = parse_lines(read_lines(spark, f"{folder}/lines"))
    return extract_columns(points, tags, fields).select(
        "doc_id", *tags, "n_chars", "text"
    )


def migrate_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Canonicalize lines with mixed time units and formatting, and quarantine malformed lines."""
    folder = require_unused_output_folder(spark, output)
    lines = materialize(canonicalize_lines(read_parsed_lines(spark, data_dir)), "lines")
    canonical_lines = well_formed(lines).select(*LINE_ORDER, "line")
    run_concurrently(
        spark,
        [
            partial(write_lines, canonical_lines, f"{folder}/lines"),
            partial(save, malformed(lines), f"{folder}/quarantine"),
        ],
    )
    return canonical_lines


def export_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all lines, back up and restore the database, and count each restored point's occurrences.

    ``<output>/differences`` holds the diff of the source and restored databases, and should be empty.
    """
    folder = require_unused_output_folder(spark, output)
    source_path, backup_path, restored_path = (
        f"{folder}/{name}" for name in ("source", "backup", "restored")
    )
    build_ingested_database(spark, data_dir, source_path)
    maintenance.export_database(spark, source_path, backup_path, gzip=True)
    maintenance.restore_database(spark, backup_path, restored_path)
    save(
        maintenance.compare_databases(spark, source_path, restored_path),
        f"{folder}/differences",
    )
    return count_row_occurrences(
        encode_lines(Database(spark, restored_path).points()).select(
            "measurement", "time_ns", "line"
        )
    )


def export_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which points would fail an export/import round trip, as a pre-migration check."""
    return audit_round_trip(read_raw_points(spark, data_dir)).select(
        "point_id", "measurement", "verdict"
    )
