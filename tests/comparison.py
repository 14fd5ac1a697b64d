"""Compare Spark results against DuckDB results or literal rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.sql_specs import expand_references


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(expand_references(statement)))


def run_sql_to_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement, data_dir).to_pandas()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB result, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_equal, actual_row, expected_row))
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [repr(round(value, 5) + 0.0) for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
