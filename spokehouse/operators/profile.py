"""Column-level profiling statistics for the tables that a run writes."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, isnull, lit

from spokehouse.functions.names import quoted
from spokehouse.operators.joins import union_all

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")


class _ProfiledColumn(NamedTuple):
    kind: str
    table: str
    name: str


def profile_tables(tables: Mapping[str, DataFrame], table_col: str) -> DataFrame:
    """Return ``column_name``, ``row_count``, ``null_count`` and exact ``distinct_count`` for each table and column.

    The table name is returned in ``table_col``. Each column is scanned once and unpivoted into (column index, value)
    rows, so all columns of the same data type share one shuffle.
    """
    columns = sorted(
        _ProfiledColumn("bigint" if dtype in _INTEGER_TYPES else dtype, table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    )
    if not columns:
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        return SparkSession.active().createDataFrame(
            [], f"{quoted(table_col)} string, column_name string, {counts_ddl}"
        )

    def unpivot(column_group: list[_ProfiledColumn]) -> DataFrame:
        first = column_group[0]
        values = ", ".join(
            f"CAST({quoted(column.name)} AS {first.kind})" for column in column_group
        )
        exploded = tables[first.table].selectExpr(
            f"posexplode(array({values})) AS (position, value)"
        )
        return exploded.selectExpr(
            f"position + {columns.index(first)} AS number", "value"
        )

    partial_counts = union_all(
        _compute_partial_counts(
            union_all(
                unpivot(list(group))
                for _, group in groupby(dtype_cols, lambda column: column.table)
            ),
            dtype,
        )
        for dtype, dtype_cols in groupby(columns, lambda column: column.kind)
    )
    # Add zero counts for every column so that columns of empty tables still appear in the result.
    zeros = partial_counts.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "id", "0", "0", "0"
    )
    totals = (
        partial_counts.union(zeros)
        .groupBy("number")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return totals.select(
        lit([column.table for column in columns])[col("number")].alias(table_col),
        lit([column.name for column in columns])[col("number")].alias("column_name"),
        *_COUNT_COLUMNS,
    )


def _compute_partial_counts(unpivoted: DataFrame, dtype: str) -> DataFrame:
    """Compute partial counts that can be summed per column, because equal values fall into the same group.

    Each range of 64 consecutive integers is packed into one bitmap, which compresses dense ids before the shuffle.
    """
    bucket, bit = (
        ("value >> 6", "1L << int(value & 63)")
        if dtype == "bigint"
        else ("value", "nvl2(value, 1L, null)")
    )
    grouped = unpivoted.selectExpr(
        "number", f"{bucket} AS word", f"{bit} AS bit"
    ).groupBy("number", "word")
    return grouped.agg(
        count("*").alias("row_count"),
        count_if(isnull("bit")).alias("null_count"),
        bit_count(bit_or("bit")).alias("distinct_count"),
    ).drop("word")
