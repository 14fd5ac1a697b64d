"""CSV cell parsing and type checks shared by ingestion, schema inference and validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

NULL_MARKER = "NULL"

_INTEGER = r"[+-]?\d+"
_DATE = r"\d{4}-\d{2}-\d{2}"

# Valid formats for each data type. Spark's casts alone are more lenient: they accept "1d" as a double and "y" as true.
_CELL_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:\d++(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"(?:[ T]\d{1,2}:\d{2}.*)?",
    "boolean": r"(?i:true|false)",
}

# The most common formats, restricted to numbers that cannot overflow and days that exist in every month.
_FAST_PATH_PATTERNS = {
    "int": r"-?\d{1,9}",
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d++(?:\.\d++)?",
    "date": r"[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])",
    "string": r'[^,"]*+',
}

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(
        _matches(cell, _QUOTED_CELL), replace(inner, lit('""'), lit('"'))
    ).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a CSV line into a variable-length array of cells, removing enclosing quotes."""
    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_QUOTED_CELL}|[^,]*+),"))
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def matches_schema_fast(line: Column, data_types: Iterable[str]) -> Column:
    """Check that a line has one valid cell per data type without splitting it. Some valid lines also fail the check."""
    return _matches(
        line,
        ",".join(
            f"(?:{_FAST_PATH_PATTERNS.get(dtype, '')}|{NULL_MARKER}|)"
            for dtype in data_types
        ),
    )


def has_value(cell: Column) -> Column:
    """Check that a cell is neither empty nor the null marker."""
    return ~cell.isin("", NULL_MARKER)


def cast_cell(cell: Column, data_type: str) -> Column:
    """Cast an already validated cell to ``data_type``, returning null for missing values."""
    return when(has_value(cell), cell.try_cast(data_type))


def try_cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``data_type``, returning null for missing or invalid values."""
    pattern = _CELL_PATTERNS.get(data_type)
    return (
        when(_matches(cell, pattern), cell.try_cast(data_type))
        if pattern
        else cast_cell(cell, data_type)
    )
