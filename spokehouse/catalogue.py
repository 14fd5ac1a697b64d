"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.changes import queries as changes
from spokehouse.cleaning import queries as cleaning
from spokehouse.ingest import queries as ingest
from spokehouse.maintenance import queries as maintenance
from spokehouse.marts import queries as marts
from spokehouse.models import queries as models
from spokehouse.plans import queries as plans
from spokehouse.reports import queries as reports
from spokehouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        ingest,
        cleaning,
        marts,
        changes,
        streaming,
        maintenance,
        reports,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
