"""Built-in transports for a remote store: HTTP for pushes, Arrow Flight for extracts."""

import json
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlencode

import pyarrow as pa

from pointframe.sources.push import Reply, Request
from pointframe.sources.remote import RemoteQuery


@dataclass(frozen=True)
class HttpSender:
    """Sends each request body to ``url`` via HTTP POST.

    ``url_params`` maps query parameters to the request columns that hold their values, such as
    ``{"db": "db_name"}``. Pass credentials in ``headers``.
    """

    url: str
    url_params: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 10.0

    def __call__(self, request: Request) -> Reply:
        params = {
            name: request.context[column] for name, column in self.url_params.items()
        }
        serialized = {
            name: json.dumps(value) if isinstance(value, bool) else value
            for name, value in params.items()
        }
        query = urlencode(
            {name: value for name, value in serialized.items() if value is not None}
        )
        separator = "&" if "?" in self.url else "?"
        http_request = urllib.request.Request(
            self.url + (query and separator + query), request.body
        )
        http_request.add_header("Content-Type", "text/plain; charset=utf-8")
        if request.gzipped:
            http_request.add_header("Content-Encoding", "gzip")
        for name, value in self.headers.items():
            http_request.add_header(name, value)
        opener = urllib.request.build_opener(_PassthroughErrorProcessor)
        with opener.open(http_request, timeout=self.timeout_seconds) as response:
            body = response.read().decode(errors="replace")
            return Reply(response.status, response.headers.items(), body)


class _PassthroughErrorProcessor(urllib.request.HTTPErrorProcessor):
    """Returns error and redirect responses unchanged. Following a redirect would drop the request body."""

    def http_response(self, request, response):
        return response

    https_response = http_response


@dataclass(frozen=True)
class FlightFetcher:
    """Sends each query to ``location`` as a JSON ticket. Pass credentials in ``headers``."""

    location: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float | None = None

    def __call__(self, query: RemoteQuery) -> pa.Table:
        # Import lazily: not every pyarrow build includes Flight, and nothing else here needs it.
        from pyarrow import flight

        # These keys are defined by the query ticket format.
        ticket = {
            "database": query.database,
            "sql_query": query.text,
            "query_type": query.language,
        }
        if query.params:
            ticket["params"] = dict(query.params)
        headers = [
            (name.lower().encode(), value.encode())
            for name, value in self.headers.items()
        ]
        options = flight.FlightCallOptions(
            headers=headers, timeout=self.timeout_seconds
        )
        with flight.connect(self.location) as client:
            return client.do_get(flight.Ticket(json.dumps(ticket)), options).read_all()
