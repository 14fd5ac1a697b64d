"""Infer column names and types from CSV files, for all entities in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, posexplode, when

from spokehouse.functions.cells import has_value, split_cells, try_cast_cell
from spokehouse.sources.landing import CsvLines

DEFAULT_SAMPLE_FRACTION = 0.3

# Types within a family are ordered from narrowest to widest. Columns that mix families fall back to string.
_TYPE_FAMILIES = (
    ("int", "bigint", "double"),
    ("date", "timestamp"),
    ("boolean",),
    ("string",),
)
_TYPES = [name for family in _TYPE_FAMILIES for name in family]
_FAMILY_OF_TYPE = [index for index, family in enumerate(_TYPE_FAMILIES) for _ in family]


def infer_columns(lines: CsvLines) -> DataFrame:
    """Return one row per header cell: ``entity``, 1-based ``column_no``, original ``column_name`` and ``data_type``.

    Expects one file per entity in ``lines``. Each column gets the narrowest type that fits all its values, or string
    if it has no values. Only the narrowest and widest observed types are shuffled, so record order does not matter.
    """
    type_bounds_df = (
        _explode_cells(lines.records, "cell")
        .where(has_value(col("cell")))
        .select("entity", "position", _narrowest_type(col("cell")).alias("type"))
        .groupBy("entity", "position")
        .agg(F.min("type").alias("narrowest"), F.max("type").alias("widest"))
    )
    families = lit(_FAMILY_OF_TYPE)
    data_type = when(
        get(families, "narrowest") == get(families, "widest"),
        get(lit(_TYPES), "widest"),
    )
    return (
        _explode_cells(lines.headers, "column_name")
        .join(type_bounds_df, ["entity", "position"], "left")
        .select(
            "entity",
            (col("position") + 1).alias("column_no"),
            "column_name",
            data_type.otherwise("string").alias("data_type"),
        )
    )


def infer_schemas(lines: CsvLines) -> dict[str, list[tuple[str, str]]]:
    """Infer each entity's column names and Spark types, in header order."""
    schemas: dict[str, list[tuple[str, str]]] = {}
    for entity, _, name, data_type in sorted(infer_columns(lines).collect()):
        schemas.setdefault(entity, []).append(
            (name, "timestamp_ntz" if data_type == "timestamp" else data_type)
        )
    return schemas


def _explode_cells(lines_df: DataFrame, output_col: str) -> DataFrame:
    return lines_df.select(
        "entity",
        posexplode(split_cells(col("line_text"))).alias("position", output_col),
    )


def _narrowest_type(cell: Column) -> Column:
    """Return the index in ``_TYPES`` of the first type the cell can be cast to."""
    overflows_int32 = ~try_cast_cell(cell, "bigint").between(-(2**31), 2**31 - 1)
    non_integer_type = (
        when(try_cast_cell(cell, "double").isNotNull(), _TYPES.index("double"))
        .when(try_cast_cell(cell, "date").isNotNull(), _TYPES.index("date"))
        .when(
            try_cast_cell(cell, "timestamp_ntz").isNotNull(), _TYPES.index("timestamp")
        )
        .when(try_cast_cell(cell, "boolean").isNotNull(), _TYPES.index("boolean"))
        .otherwise(_TYPES.index("string"))
    )
    return coalesce(_TYPES.index("int") + overflows_int32.cast("int"), non_integer_type)
