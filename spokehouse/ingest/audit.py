"""Data quality checks on landed files: backlog, header mismatches, duplicate files and invalid records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    get,
    isnull,
    lit,
    lower,
    size,
    struct,
    try_element_at,
    when,
    zip_with,
)

from spokehouse.entities import ENTITIES, Entity
from spokehouse.functions.cells import (
    cast_cell,
    has_value,
    matches_schema_fast,
    split_cells,
    try_cast_cell,
)
from spokehouse.functions.checksums import checksum
from spokehouse.lakehouse import BRONZE_LAYOUTS, Namespace
from spokehouse.operators.joins import lookup
from spokehouse.sources.landing import CsvLines, is_initial_file
from spokehouse.storage.scratch import Scratch, stage

QUARANTINE_TABLE = "quarantine"


def summarise_backlog(lines: CsvLines) -> DataFrame:
    """Return the file count, record count and partition source column for each entity found, declared or not."""
    flagged_df = lines.headers.select(
        "entity", lit(True).alias("is_header"), is_initial_file().alias("opens")
    ).union(lines.records.select("entity", lit(False), lit(False)))
    return flagged_df.groupBy("entity").agg(
        count_if("is_header").alias("file_count"),
        count_if(~col("is_header")).alias("record_count"),
        bool_or("opens").alias("has_schema_file"),
        _lookup_by_entity(
            {name: layout.source for name, layout in BRONZE_LAYOUTS.items()}
        ).alias("layout_column"),
    )


def check_headers(lines: CsvLines) -> DataFrame:
    """Compare each file's lowercased header with its entity's declared columns and report the most severe mismatch.

    Loading maps cells by position, so anything but ``ok`` and ``case_only`` may put values in the wrong column.
    """
    expected = col("declared")
    actual = col("names")
    status = (
        when(size(array_distinct(actual)) < size(actual), "collision")
        .when(size(array_except(expected, actual)) > 0, "missing_columns")
        .when(size(array_except(actual, expected)) > 0, "extra_columns")
        .when(actual != expected, "reordered")
        .when(lower("line_text") != col("line_text"), "case_only")
        .otherwise("ok")
    )
    headers_df = lines.headers.where(col("entity").isin(*ENTITIES)).withColumns(
        {
            "declared": _lookup_by_entity(
                {name: list(entity.columns) for name, entity in ENTITIES.items()}
            ),
            "names": split_cells(lower("line_text")),
        }
    )
    return headers_df.select(
        "entity",
        "file_name",
        array_join(actual, ",").alias("standard_header"),
        status.alias("verdict"),
    )


def find_header_mismatches(lines: CsvLines) -> DataFrame:
    """Return the :func:`check_headers` rows for files whose values may load into the wrong columns."""
    return check_headers(lines).where(~col("verdict").isin("ok", "case_only"))


def find_duplicate_files(lines: CsvLines, arrivals: DataFrame) -> DataFrame:
    """Find files with the same records as an earlier file of the same entity, reported as ``original_file``.

    The loader tracks files by name only, so it ingests duplicates and their stale rows look like the latest versions.
    ``arrivals`` has each file's ``entity``, ``file_name`` and ``landed_at``. Only one checksum per file is shuffled.
    """
    dedup_keys = ["entity", "record_count", "checksum"]
    files_df = (
        lines.records.groupBy("entity", "file_name")
        .agg(count("*").alias("record_count"), checksum("line_text").alias("checksum"))
        .join(
            arrivals.select("entity", "file_name", "landed_at"), ["entity", "file_name"]
        )
        .transform(stage)
    )
    originals_df = files_df.groupBy(*dedup_keys).agg(
        F.min(struct("landed_at", "file_name")).file_name.alias("original_file")
    )
    duplicates_df = lookup(files_df, originals_df, dedup_keys, "inner").where(
        col("file_name") != col("original_file")
    )
    return duplicates_df.select("entity", "file_name", "original_file", "record_count")


def validate_records(records_df: DataFrame) -> DataFrame:
    """Return the records of declared entities with a failure ``reason``, which is null for valid records.

    Most records pass a fast-path check. Only the rest are split and validated cell by cell.
    """
    line, entity = col("line_text"), col("entity")
    types_by_entity = {
        name: list(spec.columns.values()) for name, spec in ENTITIES.items()
    }
    passes_fast_check = reduce(
        or_,
        (
            (entity == name) & matches_schema_fast(line, types)
            for name, types in types_by_entity.items()
        ),
    )
    cells = split_cells(line)
    expected_types = _lookup_by_entity(types_by_entity)
    reason = (
        when(passes_fast_check, None)
        .when(size(cells) < size(expected_types), "too_few_cells")
        .when(size(cells) > size(expected_types), "too_many_cells")
        .when(
            array_contains(zip_with(cells, expected_types, _is_type_mismatch), True),
            "bad_cell",
        )
    )
    return records_df.where(entity.isin(*ENTITIES)).withColumn("reason", reason)


def quarantine_invalid_records(lines: CsvLines, namespace: Namespace) -> DataFrame:
    """Write the valid and invalid records of declared entities to separate tables, and return the invalid ones.

    Valid records are cast and written to ``accepted_<entity>``. Invalid records go to ``quarantine`` with their raw
    text, failure reason and occurrence count per file. Every record is read and validated once, and is written to
    exactly one table.
    """
    is_valid = isnull("reason")
    with Scratch(namespace.spark) as scratch:
        validated_df = scratch.stage(
            validate_records(lines.records), partition_by="entity"
        )
        valid_df = validated_df.where(is_valid).withColumn(
            "cells", split_cells(col("line_text"))
        )
        invalid_groups = validated_df.where(~is_valid).groupBy(
            "entity", "file_name", "line_text", "reason"
        )
        tables = {
            QUARANTINE_TABLE: invalid_groups.agg(count("*").alias("record_count"))
        }
        for name, entity in ENTITIES.items():
            tables[f"accepted_{name}"] = valid_df.where(col("entity") == name).select(
                *_cast_columns(entity)
            )
        return namespace.replace_tables(tables)[QUARANTINE_TABLE]


def _is_type_mismatch(cell: Column, declared: Column) -> Column:
    """Check whether a cell has a value that cannot be cast to the ``declared`` type."""
    dtypes = sorted(
        {dtype for entity in ENTITIES.values() for dtype in entity.columns.values()}
        - {"string"}
    )
    return has_value(cell) & reduce(
        or_,
        ((declared == dtype) & isnull(try_cast_cell(cell, dtype)) for dtype in dtypes),
    )


def _cast_columns(entity: Entity) -> list[Column]:
    """Build expressions that cast a valid record's cells to the entity's declared columns."""
    columns = enumerate(entity.columns.items())
    return [
        cast_cell(get("cells", position), dtype).alias(name)
        for position, (name, dtype) in columns
    ]


def _lookup_by_entity(values: dict[str, object]) -> Column:
    """Look up the value for each row's entity, returning null if the entity is not in ``values``."""
    entity_map = create_map(*(lit(part) for entry in values.items() for part in entry))
    return try_element_at(entity_map, "entity")
