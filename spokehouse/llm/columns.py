"""Helpers for normalising operator input columns and avoiding name collisions with intermediate columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    replace,
    split,
    struct,
)

from spokehouse.functions.names import quoted


def to_valid_text(column: str | Column) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    value = col(quoted(column)) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(value.cast("string"), lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single character is cheaper than on a regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def cast_id(column: str) -> Column:
    """Cast an integer id column to a 64-bit long."""
    return col(quoted(column)).cast("long")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` so their names cannot collide with intermediate columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    """Unpack the ``row`` struct and append the other columns, which replace same-named fields (case-insensitive)."""
    added_columns = [name for name in df.columns if name != "row"]
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_columns), *added_columns
    )
