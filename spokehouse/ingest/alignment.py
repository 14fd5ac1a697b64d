"""Parse CSV records by header name to recover files with reordered, extra or missing columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    when,
)

from spokehouse.entities import Entity
from spokehouse.functions.cells import split_cells, try_cast_cell
from spokehouse.operators.joins import lookup
from spokehouse.sources.landing import CsvLines


def align_records_by_header(lines: CsvLines, entity: Entity) -> DataFrame:
    """Return an entity's records aligned and cast to its declared schema, along with their ``file_name``.

    Each column maps to the first case-insensitive match in the header. If there is no match, an undeclared name at
    the column's expected position is treated as a rename; otherwise the column is null.
    """
    declared_columns = list(entity.columns)
    entity_filter = col("entity") == entity.name

    def resolve_position(name: str, expected_index: int) -> Column:
        header_index = nullif(array_position("names", name), lit(0)).cast("int") - 1
        return coalesce(
            header_index,
            when(~get("names", expected_index).isin(declared_columns), expected_index),
        )

    headers_df = lines.headers.where(entity_filter).select(
        "file_name", split_cells(lower("line_text")).alias("names")
    )
    positions = array(
        *(resolve_position(name, index) for index, name in enumerate(declared_columns))
    )
    positions_df = headers_df.select("file_name", positions.alias("positions"))

    records_df = lookup(
        lines.records.where(entity_filter), positions_df, "file_name", "inner"
    )
    typed_columns = (
        try_cast_cell(get("cells", col("positions")[index]), data_type).alias(name)
        for index, (name, data_type) in enumerate(entity.columns.items())
    )
    return records_df.withColumn("cells", split_cells(col("line_text"))).select(
        *typed_columns, "file_name"
    )
