"""Write tables, points and lines to a database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, struct, when

from pointframe.filesystem import safe_folder_name_column
from pointframe.functions.time import Instant, instant_column, instant_ns
from pointframe.functions.values import has_text
from pointframe.model import LINE_ORDER, TIMESTAMP, role_of
from pointframe.operators.parse import parse_lines
from pointframe.operators.points import Tags, edit_tags
from pointframe.operators.schema import (
    VALIDATION_COLUMNS,
    validate_points,
    infer_columns,
    partial_write,
    widen_integers,
    write_order_columns,
)
from pointframe.operators.tables import rename_by_position, clean_table, with_role
from pointframe.plans.scratch import working_table
from pointframe.sources.database import (
    REJECTS,
    Database,
    create_database,
    database_path,
    time_range,
)
from pointframe.sources.line_files import read_lines
from pointframe.sources.load import PointLoader
from pointframe.sources.store import Table, WriteId

REJECTED_BATCHES = Table("refused_batches")


def write_table(
    table: DataFrame,
    database: str,
    measurement: str,
    now: Instant | None = None,
    write_id: WriteId | None = None,
) -> None:
    """Clean a table from ``as_table`` and append it to a measurement; null timestamps default to ``now``.

    The schema is known up front, so this takes a single pass. A column whose type differs from the
    stored type raises an error. Columns without a role are stored as the rows' origin metadata.
    """
    db = Database(table.sparkSession, database)
    if not db.has_applied(write_id):
        db.commit(
            [db.stage_measurement(measurement, _prepare_for_write(table, now))],
            write_id,
        )


def replace_table(
    table: DataFrame, database: str, measurement: str, since: Instant | None = None
) -> None:
    """Overwrite a measurement with a table, either entirely or from ``since`` onward.

    Day partitions before ``since`` are not rewritten. The table must have no rows before that time.
    """
    db = Database(table.sparkSession, database)
    db.commit(
        db.stage_range(
            measurement,
            time_range(since, None),
            _prepare_for_write(table, not_before=since),
        )
    )


def _prepare_for_write(
    table: DataFrame, now: Instant | None = None, not_before: Instant | None = None
) -> DataFrame:
    """Clean the table and ensure that every row has a 64-bit timestamp."""
    renamed, columns = rename_by_position(clean_table(table))
    time_cols = [
        name
        for name, c in columns.items()
        if (c.name, role_of(c)) == ("time_ns", TIMESTAMP)
    ]
    if not time_cols:
        raise ValueError(
            "the table has no time_ns with the timestamp role; see as_table"
        )
    time_ns = coalesce(col(time_cols[0]).cast("bigint"), instant_column(now))
    if not_before is not None:
        range_error = raise_error("a row lies before the range that is being replaced")
        time_ns = when(time_ns < instant_ns(not_before), range_error).otherwise(time_ns)
    other_cols = (
        col(name).alias(c.name) for name, c in columns.items() if name != time_cols[0]
    )
    return renamed.select(*other_cols, with_role(time_ns, "time_ns", TIMESTAMP))


def write_points(
    points: DataFrame,
    database: str,
    default_tags: Tags | None = None,
    accept_partial: bool | Column = True,
    now: Column | Instant | None = None,
    order: Sequence[str] | None = None,
    write_id: WriteId | None = None,
) -> DataFrame:
    """Append points to their measurement tables and return the rows rejected by this write.

    ``default_tags`` override a point's own tags. Missing timestamps default to ``now``, and
    points without a usable field are skipped. See ``write_validated`` for the other options.
    """
    tagged = points if default_tags is None else edit_tags(points, default_tags)
    return write_validated(
        validate_points(tagged, now), database, accept_partial, order, write_id
    )


def ingest_lines(
    lines: DataFrame,
    database: str,
    precision: str | Column = "ns",
    accept_partial: bool | Column = True,
    now: Column | Instant | None = None,
    order: Sequence[str] | None = None,
    write_id: WriteId | None = None,
) -> DataFrame:
    """Parse lines, append them to their tables and return the rows rejected by this write.

    Rejected rows retain their full ``line`` and ``time_unit``, so they can be reingested.
    """
    parsed = parse_for_write(lines, precision, now)
    return write_validated(parsed, database, accept_partial, order, write_id)


def ingest_files(
    spark: SparkSession,
    folder: str,
    database: str,
    precision: str = "ns",
    accept_partial: bool = True,
    now: Instant | None = None,
    write_id: WriteId | None = None,
) -> DataFrame:
    """Ingest a directory of plain and gzipped line files in filename order, one batch per file."""
    return ingest_lines(
        read_lines(spark, folder),
        database,
        precision,
        accept_partial,
        now,
        write_id=write_id,
    )


def parse_for_write(
    lines: DataFrame, precision: str | Column, now: Column | Instant | None
) -> DataFrame:
    """Run ``parse_lines`` and add the ``time_unit`` needed to reparse rejected lines."""
    return parse_lines(lines, precision, now).withColumn("time_unit", lit(precision))


def write_validated(
    points: DataFrame,
    database: str,
    accept_partial: bool | Column = True,
    order: Sequence[str] | None = None,
    write_id: WriteId | None = None,
    add_columns: bool = True,
) -> DataFrame:
    """Write the output of ``parse_lines`` or ``validate_points`` and return this write's rejected rows.

    ``order`` lists the columns that define the write order, defaulting to ``write_order_columns``;
    they are stored as each row's origin. If ``accept_partial`` is false, one invalid row rejects all
    rows with the same value in the first ``order`` column. If ``add_columns`` is false, rows with
    unknown measurements or columns are rejected. Repeating a committed ``write_id`` is a no-op.
    """
    db = Database(points.sparkSession, database)
    if db.has_applied(write_id):
        return db.rejects().limit(0)
    loader = PointLoader(
        db, order or write_order_columns(points), accept_partial, write_id, add_columns
    )
    return loader.store(points.withColumn("database", lit(db.name)))


def register_column_types(
    points: DataFrame, database: str, order: Sequence[str] | None = None
) -> None:
    """Register the column types that ``write_validated`` would infer, without writing any points.

    The points can then be written in any batches and in any order with the same result.
    """
    with working_table(infer_columns(points, order=order), "types") as columns:
        create_database(
            points.sparkSession, Database(points.sparkSession, database).path, columns
        )


def ingest_routed(
    lines: DataFrame,
    root: str,
    precision: str | Column = "ns",
    now: Column | Instant | None = None,
) -> Database:
    """Ingest each batch into the database named by its ``db_name``, honouring its ``accept_partial``.

    All databases are written together, each under its ``database_path`` in ``root``, and returned
    as a single ``Database`` with ``db_name`` in every row's origin. Batches without a database
    name are rejected and recorded in the ``refused_batches`` table.
    """
    all_databases = Database.create(lines.sparkSession, database_path(root, None))
    unroutable_lines = lines.filter(~has_text("db_name") & has_text("line"))
    all_databases.stage(
        REJECTED_BATCHES,
        unroutable_lines.groupBy("batch_id").agg(count("*").alias("n_lines")),
    )
    parsed = parse_for_write(lines.filter(has_text("db_name")), precision, now)
    loader = PointLoader(all_databases, [*LINE_ORDER, "db_name"], col("accept_partial"))
    loader.store(parsed.withColumn("database", safe_folder_name_column(col("db_name"))))
    return all_databases


def replay_rejects(
    spark: SparkSession, database: str, order: Sequence[str] | None = None
) -> DataFrame:
    """Reingest rows that were rejected only because integers were sent to float columns.

    They are removed from the rejects table in the same commit, so replaying is idempotent. Returns
    the repaired points. ``order`` lists their origin columns, as in ``write_validated``.
    """
    db = Database(spark, database)
    columns = db.columns()
    rejects = db.rejects().withColumn("database", lit(db.name))
    is_conflict = col("outcome") == "conflict"
    conflicts = rejects.filter(is_conflict).withColumn(
        "_before", struct(*rejects.columns)
    )
    repaired, still_rejected = partial_write(
        widen_integers(conflicts.drop(*VALIDATION_COLUMNS), columns), columns
    )
    remaining_rejects = rejects.filter(~is_conflict).unionByName(
        still_rejected.select("_before.*")
    )
    rejects_rewrite = db.superseding(db.parts(db.own(REJECTS)))
    PointLoader(db, order or write_order_columns(rejects)).store(
        repaired.drop("_before"), remaining_rejects, rejects_rewrite
    )
    return repaired.drop("_before", "database")
