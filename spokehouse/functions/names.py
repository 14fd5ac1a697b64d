"""Quote and normalise column names from source files, which may contain any character."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


class ColumnCollisionError(ValueError):
    """Raised when two column names differ only in case."""


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def lowercase_names(names: Iterable[str]) -> list[str]:
    """Lowercase names, raising :class:`ColumnCollisionError` if the result contains duplicates."""
    lowercased = [name.lower() for name in names]
    collisions = sorted(
        name for name, count in Counter(lowercased).items() if count > 1
    )
    if collisions:
        raise ColumnCollisionError(
            f"column names differ only in case: {', '.join(collisions)}"
        )
    return lowercased


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names in a single projection."""
    names = lowercase_names(df.columns)
    return df if names == df.columns else df.toDF(*names)
