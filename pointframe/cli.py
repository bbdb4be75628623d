"""Load, query, downsample and export time series with Spark."""

import argparse
import inspect
import json
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    raise_error,
    when,
)

import pointframe as pf
from pointframe.functions.replies import is_success_status
from pointframe.functions.time import LONG_UNIT_NAMES, NANOS_PER_UNIT
from pointframe.jobs.catalog import JOBS
from pointframe.jobs.inputs import SCHEMAS, arrival_ns, read_points
from pointframe.jobs.pushes import load_battery_reports
from pointframe.jobs.streams import durable_sensor_ingest, push_temperatures
from pointframe.plans.execution import repartition_if_small
from pointframe.sources.push import Sender, dry_run, final_replies
from pointframe.streaming.batches import await_all

Options = argparse.Namespace
# A command returns its exit status, or None for success.
Command = Callable[[SparkSession, Options], int | None]

_MAX_REASONS_SHOWN = 5


def create_database(spark: SparkSession, options: Options) -> None:
    """Create a database, optionally with predefined column types."""
    known_columns = (
        spark.read.parquet(options.known_columns) if options.known_columns else None
    )
    pf.create_database(spark, options.database, known_columns)


def write_points(spark: SparkSession, options: Options) -> None:
    """Write a Parquet table with the raw_points schema to a database."""
    points = read_points(spark, options.input)
    tags = dict(options.tag)
    write_id = options.write_id
    _print_reject_summary(
        pf.write_points(
            points, options.database, tags, True, arrival_ns(), ["point_id"], write_id
        )
    )


def ingest_lines(spark: SparkSession, options: Options) -> None:
    """Ingest a Parquet table with the raw_lines schema into a database."""
    lines = repartition_if_small(
        spark.read.schema(SCHEMAS["raw_lines"]).parquet(options.input)
    )
    unit = col("time_unit")
    accept_partial = not options.atomic
    _print_reject_summary(
        pf.ingest_lines(
            lines,
            options.database,
            unit,
            accept_partial,
            arrival_ns(),
            write_id=options.write_id,
        )
    )


def ingest_files(spark: SparkSession, options: Options) -> None:
    """Ingest a directory of plain or gzipped line protocol files into a database."""
    unit = options.precision
    accept_partial = not options.atomic
    write_id = options.write_id
    _print_reject_summary(
        pf.ingest_files(
            spark,
            options.input,
            options.database,
            unit,
            accept_partial,
            write_id=write_id,
        )
    )


def follow_files(spark: SparkSession, options: Options) -> None:
    """Incrementally ingest line protocol files added to a directory since the last run."""
    lines = pf.read_line_stream(spark, options.input)
    await_all(
        pf.stream_ingest(
            lines,
            options.database,
            options.progress,
            options.precision,
            interval=options.interval,
        )
    )


def follow_sensors(spark: SparkSession, options: Options) -> None:
    """Stream readings and lines from a directory of input tables into the sensor measurement."""
    durable_sensor_ingest(
        spark, options.input, options.database, options.progress, options.interval
    )


def replay_rejects(spark: SparkSession, options: Options) -> None:
    """Replay rejected records whose only error is an integer value in a float column."""
    print(f"repaired: {pf.replay_rejects(spark, options.database).count()}")


def downsample(spark: SparkSession, options: Options) -> None:
    """Downsample recent rows from a source measurement into a target measurement."""
    aggs = {name: expr(aggregate) for name, aggregate in options.field}
    table_args = (options.database, options.source, options.target)
    pf.downsample(
        spark,
        *table_args,
        options.every,
        aggs,
        options.lookback,
        options.now,
        options.by,
    )


def expire(spark: SparkSession, options: Options) -> None:
    """Roll up rows older than the retention period into hourly aggregates and list unused paths."""
    pf.expire_rows(
        spark, options.database, options.measurement, options.retention, options.now
    )
    print(*pf.Database(spark, options.database).unused_paths(), sep="\n")


def query(spark: SparkSession, options: Options) -> None:
    """Run a SQL query against a database's measurements."""
    params = {name: _parse_scalar(text) for name, text in options.param}
    time_args = (options.since, options.until, options.exact_time)
    _write_or_show(
        pf.query_sql(spark, options.database, options.sql, params, *time_args),
        options.result,
    )


def show(spark: SparkSession, options: Options) -> None:
    """Show a database's column types or rejected records."""
    database = pf.Database(spark, options.database)
    _write_or_show(
        database.columns() if options.what == "columns" else database.rejects(),
        options.result,
    )


def export(spark: SparkSession, options: Options) -> None:
    """Export a database's measurements as line protocol files."""
    measurements = options.measurement or None
    since = options.since
    pf.export_database(
        spark,
        options.database,
        options.output,
        measurements,
        since,
        options.precision,
        options.gzip,
    )


def restore(spark: SparkSession, options: Options) -> int:
    """Restore a database from exported line protocol files and optionally compare it with the original."""
    _print_reject_summary(
        pf.restore_database(spark, options.input, options.database, options.precision)
    )
    if not options.compare_with:
        return 0
    n_differences = pf.compare_databases(
        spark, options.compare_with, options.database
    ).count()
    print(f"points that differ: {n_differences}")
    return int(n_differences > 0)


def export_points(spark: SparkSession, options: Options) -> None:
    """Export a Parquet table with the raw_points schema as line protocol files."""
    metrics = Observation()
    lines = pf.encode_lines(read_points(spark, options.input), options.precision)
    observed_lines = lines.observe(
        metrics,
        F.count("line").alias("lines"),
        count_if(isnull("line")).alias("skipped"),
    )
    pf.write_lines(observed_lines, options.output, options.gzip)
    print(
        "exported: {lines}, skipped for a time that cannot be rescaled: {skipped}".format(
            **metrics.get
        )
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Compact a database's small files and list unused paths."""
    pf.compact_files(spark, options.database)
    print(*pf.Database(spark, options.database).unused_paths(), sep="\n")


def push(spark: SparkSession, options: Options) -> int:
    """Send a directory of line protocol files to a remote store."""
    lines = pf.read_lines(spark, options.input)
    read_error = raise_error(concat("file", lit(" is broken gzip or not UTF-8 text")))
    validated_lines = lines.withColumn(
        "line", when(col("readable"), col("line")).otherwise(read_error)
    )
    request_columns = {
        "db_name": lit(options.database),
        "time_unit": lit(options.precision),
    }
    request_columns["accept_partial"] = lit(not options.atomic)
    requests = pf.pack_lines(validated_lines, options.max_lines).withColumns(
        request_columns
    )
    push_kwargs = {"retries": options.retries, "concurrency": options.concurrency}
    return _report_push_results(
        pf.push_batches(requests, _build_sender(options), options.log, **push_kwargs)
    )


def load_batteries(spark: SparkSession, options: Options) -> int:
    """Send battery reports from a directory of input tables to a remote store."""
    push_kwargs = {
        "database": options.database,
        "max_lines": options.max_lines,
        "retries": options.retries,
    }
    return _report_push_results(
        load_battery_reports(
            spark, options.input, options.log, _build_sender(options), **push_kwargs
        )
    )


def follow_temperatures(spark: SparkSession, options: Options) -> None:
    """Stream temperature readings from a directory of input tables to a remote store."""
    stream_args = (
        _build_sender(options),
        options.database,
        options.progress,
        options.interval,
    )
    print(
        f"dead letters: {push_temperatures(spark, options.input, options.dead_letters, *stream_args).count()}"
    )


def extract(spark: SparkSession, options: Options) -> int:
    """Run a remote query per time slice, binding $since_ns and $until_ns, and save the results."""
    slices = pf.time_slices(spark, options.since, options.until, options.every)
    fetcher = pf.FlightFetcher(options.location, _get_auth_headers())
    params = {name: _parse_scalar(text) for name, text in options.param}
    extract_args = (
        options.database,
        options.sql,
        options.output,
        params,
        options.language,
    )
    naming = pf.Naming(
        options.role_key,
        options.role_prefix,
        ("measurement", *options.measurement_column),
    )
    n_failed = pf.extract_remote(
        slices, fetcher, *extract_args, naming=naming
    ).unreadable.count()
    print(f"failed ranges: {n_failed}")
    return int(n_failed > 0)


def run(spark: SparkSession, options: Options) -> None:
    """Run a built-in job on a directory of input tables."""
    job = JOBS[options.job]
    job_kwargs = {name: _parse_scalar(text) for name, text in options.set}
    try:
        inspect.signature(job).bind(spark, options.data_dir, **job_kwargs)
    except TypeError as error:
        raise ValueError(f"{options.job}: {error}") from None
    _write_or_show(job(spark, options.data_dir, **job_kwargs), options.result)


def _print_reject_summary(rejects: DataFrame) -> None:
    print(f"rejected: {rejects.count()}")
    error_counts = (
        rejects.groupBy("error_message").count().orderBy(desc("count"), "error_message")
    )
    for reason, count in error_counts.take(_MAX_REASONS_SHOWN):
        print(f"{count:>12}  {reason}")


def _report_push_results(reply_log: DataFrame) -> int:
    n_delivered, n_failed = (
        final_replies(reply_log)
        .select(count_if(is_success_status()), count_if(~is_success_status()))
        .first()
    )
    print(f"delivered requests: {n_delivered}, failed: {n_failed}")
    return int(n_failed > 0)


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=80)


def _get_auth_headers() -> dict[str, str]:
    authorization = os.environ.get("POINTFRAME_AUTHORIZATION")
    return {"Authorization": authorization} if authorization else {}


def _build_sender(options: Options) -> Sender:
    if options.dry_run:
        return dry_run
    if not (options.url and options.database):
        raise ValueError("give --url and --database, or --dry-run")
    url_params = {
        options.database_param: "db_name",
        "precision": "time_unit",
        "accept_partial": "accept_partial",
    }
    return pf.HttpSender(options.url, url_params, _get_auth_headers())


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_scalar(text: str) -> object:
    """Parse ``text`` as a JSON scalar, falling back to the original string."""
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return text
    return text if isinstance(value, (list, dict)) else value


def _format_job_list() -> str:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    return "\n".join(["jobs:", *summaries])


_KEY_VALUE_ARG_KWARGS = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_REPEATABLE_ARG_KWARGS = {"action": "append", "default": []}


def _build_argument_specs() -> dict[str, dict]:
    """Return ``add_argument`` kwargs by argument name. Push options can also be set by environment variables."""

    def env_default(name: str, default: object = None) -> dict:
        return {
            "default": os.environ.get(f"POINTFRAME_{name}", default),
            "help": f"or ${{POINTFRAME_{name}}}",
        }

    return {
        "database": {"help": "the database's folder, or its name at a remote store"},
        "dead_letters": {
            "help": "the folder for the lines that the store does not take"
        },
        "job": {"choices": JOBS, "metavar": "job"},
        "log": {"help": "a new folder for the log of replies"},
        "progress": {"help": "the folder in which progress is kept between runs"},
        "retention": {"help": "how long raw rows are kept, such as '2 days'"},
        "what": {"choices": ["columns", "rejects"]},
        "--atomic": {
            "action": "store_true",
            "help": "let one bad line reject its whole batch or file",
        },
        "--by": _REPEATABLE_ARG_KWARGS | {"help": "a tag to keep"},
        "--compare-with": {"help": "the database that was exported"},
        "--concurrency": {
            "type": int,
            "help": "the number of requests under way at once",
        },
        "--database": env_default("DATABASE"),
        "--database-param": {
            "default": "db",
            "help": "the URL parameter that names the database",
        },
        "--dry-run": {
            "action": "store_true",
            "help": "build and log the requests without sending them",
        },
        "--every": {"default": "5 minutes", "help": "the width of a bucket or range"},
        "--exact-time": {
            "action": "store_true",
            "help": "make the column time integer nanoseconds",
        },
        "--field": _KEY_VALUE_ARG_KWARGS
        | {
            "required": True,
            "help": "a field and its aggregate, such as top=max(value)",
        },
        "--gzip": {"action": "store_true"},
        "--interval": {
            "help": "keep running and look for files this often, such as '10 seconds'"
        },
        "--known-columns": {
            "help": "a Parquet table of measurement, column_name and column_type"
        },
        "--language": {"default": "sql"},
        "--lookback": {"default": "1 hour"},
        "--max-lines": env_default("MAX_LINES", 100_000) | {"type": int},
        "--measurement": _REPEATABLE_ARG_KWARGS
        | {"help": "a measurement to export; all by default"},
        "--measurement-column": _REPEATABLE_ARG_KWARGS
        | {"help": "a further name for the result's measurement column"},
        "--now": {
            "help": "the moment to count back from, in ISO form; the present by default"
        },
        "--param": _KEY_VALUE_ARG_KWARGS | {"help": "a query parameter"},
        "--precision": {
            "default": "ns",
            "choices": [*NANOS_PER_UNIT, *LONG_UNIT_NAMES],
            "help": "the unit of times",
        },
        "--result": {
            "help": "write the whole result to this new Parquet folder instead of showing its start"
        },
        "--retries": env_default("RETRIES", 1) | {"type": int},
        "--role-key": {
            "default": pf.Naming().role_key,
            "help": "the metadata key of a column's role",
        },
        "--role-prefix": {
            "default": "",
            "help": "a namespace that the store puts before roles",
        },
        "--set": _KEY_VALUE_ARG_KWARGS
        | {"help": "a parameter of the job, such as output=FOLDER"},
        "--since": {"help": "leave out rows before this time, given in ISO form"},
        "--tag": _KEY_VALUE_ARG_KWARGS | {"help": "a default tag"},
        "--until": {"help": "leave out rows from this time on"},
        "--url": env_default("URL"),
        "--write-id": {
            "type": pf.WriteId,
            "help": "a name for this load, so that a rerun adds nothing",
        },
    }


_REMOTE_ARGUMENTS = "--url --database --database-param --dry-run"
_PUSH_ARGUMENTS = f"input log {_REMOTE_ARGUMENTS} --max-lines --retries"
_NAMING_ARGUMENTS = "--role-key --role-prefix --measurement-column"
_COMMANDS: dict[Command, str] = {
    create_database: "database --known-columns",
    write_points: "input database --tag --write-id",
    ingest_lines: "input database --atomic --write-id",
    ingest_files: "input database --precision --atomic --write-id",
    follow_files: "input database progress --precision --interval",
    follow_sensors: "input database progress --interval",
    replay_rejects: "database",
    downsample: "database source target --field --by --every --lookback --now",
    expire: "database measurement retention --now",
    query: "database sql --param --since --until --exact-time --result",
    show: "database what --result",
    export: "database output --measurement --since --precision --gzip",
    restore: "input database --precision --compare-with",
    export_points: "input output --precision --gzip",
    compact: "database",
    push: f"{_PUSH_ARGUMENTS} --precision --atomic --concurrency",
    load_batteries: _PUSH_ARGUMENTS,
    follow_temperatures: f"input dead_letters progress {_REMOTE_ARGUMENTS} --interval",
    extract: f"location database sql since until output --every --param --language {_NAMING_ARGUMENTS}",
    run: "job data_dir --set --result",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="pointframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_specs = _build_argument_specs()
    for command, argument_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_job_list() if command is run else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in argument_names.split():
            subparser.add_argument(name, **argument_specs.get(name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    try:
        return (
            options.command(
                SparkSession.getActiveSession() or pf.get_session(), options
            )
            or 0
        )
    except (
        AnalysisException,
        OSError,
        LookupError,
        ValueError,
        pf.WriteConflictError,
    ) as error:
        print(f"pointframe: {error}", file=sys.stderr)
        return 1
