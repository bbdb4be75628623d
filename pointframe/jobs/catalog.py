"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pointframe.jobs import (
    analysis,
    downloads,
    export,
    ingest,
    lookups,
    monitoring,
    pushes,
    rollups,
    shaping,
    streams,
)

_JOB_MODULES = (
    shaping,
    export,
    ingest,
    lookups,
    rollups,
    downloads,
    pushes,
    monitoring,
    analysis,
    streams,
)

# A job is a public function defined in these modules whose first parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
