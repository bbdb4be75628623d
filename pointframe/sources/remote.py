"""Extract query results from a remote store in parallel slices.

The query text is passed through unchanged, in the store's own query language. The caller supplies
the transport: any picklable function that takes a ``RemoteQuery`` and returns an Arrow table.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from pointframe.functions.time import Duration, Instant, duration_ns, instant_ns
from pointframe.model import SLOT_TYPES
from pointframe.operators.results import Naming
from pointframe.operators.sql import Parameter, validate_query
from pointframe.sources.columnar import SavedResults, load_chunks, save_tables


class RemoteQuery(NamedTuple):
    """The query for one slice of an extract. ``context`` holds the slice's non-parameter columns."""

    database: str
    text: str
    language: str
    params: Mapping[str, Parameter]
    context: Mapping[str, object]


Fetcher = Callable[[RemoteQuery], pa.Table]


def time_slices(
    spark: SparkSession, since: Instant, until: Instant, every: Duration
) -> DataFrame:
    """Return consecutive half-open time ranges as the query parameters ``since_ns`` and ``until_ns``."""
    end_ns = instant_ns(until)
    width_ns = duration_ns(every)
    starts_df = spark.range(instant_ns(since), end_ns, width_ns).toDF("since_ns")
    return starts_df.withColumn(
        "until_ns", least(col("since_ns") + width_ns, lit(end_ns))
    )


def extract_remote(
    slices_df: DataFrame,
    fetch: Fetcher,
    database: str,
    query_text: str,
    path: str,
    params: Mapping[str, Parameter] | None = None,
    language: str = "sql",
    context_columns: Sequence[str] = (),
    naming: Naming = Naming(),
) -> SavedResults:
    """Run a query once per row of ``slices_df`` and save the results to ``path``; see ``save_tables``.

    Each slice's columns, except ``context_columns``, are bound as parameters along with ``params``.
    Each slice's result must fit in the memory of a single task. A slice that cannot be fetched is
    reported as unreadable and does not stop the others.
    """
    shared_params = dict(params or {})
    validate_query(query_text, shared_params)
    if not database:
        raise ValueError("a database is required")

    def fetch_slice(row: dict) -> pa.Table:
        context = {name: row.pop(name) for name in context_columns}
        validate_query(query_text, row)
        return fetch(
            RemoteQuery(database, query_text, language, shared_params | row, context)
        )

    return save_tables(
        load_chunks(slices_df, fetch_slice, context_columns, naming), path
    )


def run_requests(
    requests_df: DataFrame,
    fetch: Fetcher,
    path: str,
    languages: Sequence[str],
    naming: Naming = Naming(),
) -> SavedResults:
    """Run the query in each row of ``requests_df`` and save the results to ``path``; see ``save_tables``.

    Each request has ``db_name``, ``language``, ``query_text`` and ``params`` (typed like a point's
    fields), and may specify its result's ``measurement_column``. The remaining columns identify
    the request. Requests with no database, no query text or a language outside ``languages`` are
    not sent. Like failed requests, they are reported as unreadable.
    """

    def fetch_result(row: dict) -> pa.Table:
        param_slots = (
            (name, [field[slot] for slot in SLOT_TYPES])
            for name, field in row["params"] or ()
        )
        params = {
            name: next((value for value in slots if value is not None), None)
            for name, slots in param_slots
        }
        validate_query(row["query_text"], params)
        if not row["db_name"] or row["language"] not in languages:
            raise ValueError(
                f"a request needs a database and one of the languages {', '.join(languages)}"
            )
        return fetch(
            RemoteQuery(row["db_name"], row["query_text"], row["language"], params, {})
        )

    request_columns = [
        "db_name",
        "language",
        "query_text",
        "params",
        "measurement_column",
    ]
    return save_tables(
        load_chunks(requests_df, fetch_result, request_columns, naming), path
    )
