"""Reference DuckDB SQL that independently computes each job's expected result from the same input tables.

Each file is named after its job. A ``{{name}}`` placeholder expands to the common table expressions
in ``shared/<name>.sql``.
"""

import re
from importlib.resources import files


def list_jobs_with_sql() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """Return a self-contained query that computes a job's expected result."""
    return expand_sql_fragments(
        files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )


def expand_sql_fragments(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "\n" + expected_sql(f"shared/{match[1]}"), sql
    )
