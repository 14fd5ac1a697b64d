"""Reference SQL queries that define each job's expected output, stored in ``sql`` directories next to the jobs.

The queries run on DuckDB against views named after the tables in a data directory, and share no code with the Spark
jobs. The tests compare the results of both. Within a query, ``${name}`` references another query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def sql_spec(name: str) -> str:
    """Load the named query and expand its references."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(name)
    return expand_references(path.read_text(encoding="utf-8"))


def expand_references(query: str) -> str:
    """Replace each ``${name}`` reference with the named query as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{sql_spec(match[1])})", query)
