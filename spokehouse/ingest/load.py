"""Stream landed CSV files into append-only bronze tables, ingesting each file exactly once."""

from __future__ import annotations

import logging
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from spokehouse.concurrency import run_concurrently
from spokehouse.entities import ENTITIES, INGESTED_AT
from spokehouse.functions.dates import instant_to_ntz
from spokehouse.functions.names import lowercase_names, quoted
from spokehouse.ingest.inference import infer_schemas
from spokehouse.lakehouse import Namespace
from spokehouse.operators.joins import lookup, within
from spokehouse.sources.landing import LandingArea
from spokehouse.storage.filesystem import join_path
from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Table
from spokehouse.storage.upsert import replace_rows
from spokehouse.streaming.runner import StreamRun, run_one_batch

_log = logging.getLogger(__name__)

# Optional columns that record a bronze row's source file and load run.
LINEAGE_COLUMNS = ("file_name", "run_no")

# Prefix for source columns whose names collide with the loader's metadata columns.
_ESCAPE_PREFIX = "own_"
_RESERVED_NAME_PATTERN = re.compile(
    f"({_ESCAPE_PREFIX})*({'|'.join([INGESTED_AT, *LINEAGE_COLUMNS])})"
)
_SOURCE_FILE = "_source_file"
_LANDED_AT = "_landed_at"


@dataclass(frozen=True)
class LoadOptions:
    """Options for a bronze load.

    Attributes:
        infer_declared: Infer schemas for declared entities as well as for unknown folders.
        inference_sample: Fraction of the initial file's records to sample for schema inference. Defaults to all.
        max_files_per_batch: Maximum files committed per micro-batch, so that an interrupted load keeps its progress.
        arrivals: Rows of ``entity``, ``file_name`` and ``landed_at``. If set, ``ingested_at`` is the file's arrival
            time instead of the load time, which preserves the order of record versions within a backlog.
        run_no: If set, add ``file_name`` and this ``run_no`` to each row for lineage.
        rewritable: Write plain tables that include ``file_name``, so that they can be compacted and rows can be
            rolled back or deleted. By default the tables are managed by Spark's streaming sink, which commits
            atomically on any file system but does not allow other writers. Must be the same in every run.
    """

    infer_declared: bool = False
    inference_sample: float | None = None
    max_files_per_batch: int | None = None
    arrivals: DataFrame | None = None
    run_no: int | None = None
    rewritable: bool = False


def table_name(entity: str) -> str:
    """Return an entity folder's table name. Invalid names are sanitised and get a checksum suffix for uniqueness."""
    sanitised = re.sub(r"[^a-z0-9_]", "_", entity.lower())
    return (
        sanitised
        if sanitised == entity
        else f"{sanitised}_{zlib.crc32(entity.encode()):08x}"
    )


def name_in_files(column: str) -> str:
    """Return a column's name in the source files, removing the ``own_`` prefix used to escape reserved names."""
    return (
        column.removeprefix(_ESCAPE_PREFIX)
        if _RESERVED_NAME_PATTERN.fullmatch(column)
        else column
    )


def load_landing_area(
    bronze: Namespace,
    landing_dir: str,
    checkpoint_dir: str,
    options: LoadOptions = LoadOptions(),
) -> dict[str, DataFrame]:
    """Load all new files, using modification times as arrival times unless ``options.arrivals`` is set."""
    area = LandingArea(bronze.spark, landing_dir)
    resolved_options = (
        replace(options, arrivals=area.arrivals())
        if options.arrivals is None
        else options
    )
    return BronzeLoader(area, bronze, checkpoint_dir).load_all(resolved_options)


def remove_files(table: Table, files: DataFrame) -> None:
    """Delete rows whose ``file_name`` is in ``files`` from a rewritable table, rewriting only affected partitions."""
    partition_source_cols = table.partitioning.sources if table.partitioning else []
    with Scratch(table.spark) as scratch:
        matched_df = within(
            table.read(), scratch.stage(files.select("file_name").distinct())
        )
        replace_rows(
            table,
            scratch.stage(
                matched_df.select("file_name", *partition_source_cols).distinct()
            ),
            matched_df.limit(0),
        )


def read_records(bronze: Namespace, entity: str) -> DataFrame:
    """Read an entity's bronze table without its lineage columns."""
    return read_bronze(bronze, entity).drop(*LINEAGE_COLUMNS)


def read_bronze(bronze: Namespace, entity: str) -> DataFrame:
    """Read an entity's bronze table."""
    return _restore_column_order(bronze.read(table_name(entity)), entity)


def stream_bronze(bronze: Namespace, entity: str) -> DataFrame:
    """Stream the rows appended to an entity's bronze table."""
    return _restore_column_order(bronze.table(table_name(entity)).stream(), entity)


def _restore_column_order(df: DataFrame, entity: str) -> DataFrame:
    """Restore the declared column order.

    Partition columns are moved to the end on write, but column order determines tie-breaking between record versions.
    """
    declared_columns = list(ENTITIES[entity].columns) if entity in ENTITIES else []
    positions = {name: position for position, name in enumerate(declared_columns)}
    ordered_columns = sorted(
        df.columns, key=lambda name: positions.get(name.lower(), len(positions))
    )
    return (
        df
        if ordered_columns == df.columns
        else df.select(*map(quoted, ordered_columns))
    )


def _build_lineage_columns(options: LoadOptions) -> dict[str, Column]:
    """Build the lineage column expressions, or return an empty dict if the options do not require them."""
    if options.run_no is None and not options.rewritable:
        return {}
    return dict(
        zip(LINEAGE_COLUMNS, [col(_SOURCE_FILE), lit(options.run_no).cast("int")])
    )


def _append_to_plain_table(
    stream_df: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append each micro-batch. A replayed batch may already be written, so rows from its files are deleted first."""
    if not table.exists():
        table.create(table.spark.range(0).select().to(stream_df.schema.toNullable()))
    is_replay = run.was_interrupted(table.spark)

    def write_batch(batch_df: DataFrame) -> None:
        nonlocal is_replay
        if is_replay:
            remove_files(table, batch_df)
        is_replay = False
        table.append(batch_df)

    return run.each_batch(stream_df, write_batch)


@dataclass(frozen=True)
class BronzeLoader:
    """Loads a landing area into a namespace, keeping one checkpoint per entity under ``checkpoint_dir``."""

    area: LandingArea
    bronze: Namespace
    checkpoint_dir: str

    def load_all(self, options: LoadOptions = LoadOptions()) -> dict[str, DataFrame]:
        """Load new files from all entity folders concurrently and return the bronze tables by entity.

        Folders with neither a declared schema nor an initial file to infer one from are skipped. If an entity
        fails, the others still finish before the error is raised.
        """
        self.bronze.create()
        load_tasks = {
            entity: partial(self._load, entity, options)
            for entity in self.area.entities()
        }
        return {
            entity: df
            for entity, df in run_concurrently(self.area.spark, load_tasks).items()
            if df is not None
        }

    def load(
        self,
        entity: str,
        options: LoadOptions = LoadOptions(),
        max_batches: int | None = None,
    ) -> DataFrame:
        """Load one entity's new files and return its bronze table.

        If ``max_batches`` is set, stop after exactly that many batches; the next load resumes from the checkpoint.
        """
        self.bronze.create()
        df = self._load(entity, options, max_batches)
        if df is None:
            raise ValueError(
                f"{entity} has neither a declared schema nor an opening file"
            )
        return df

    def _schema(self, entity: str, options: LoadOptions) -> Mapping[str, str]:
        """Return an entity's lowercase column names and types, or an empty mapping if no schema can be determined.

        Later runs reuse the inferred schema from the existing table, unless partitioning has reordered its columns.
        """
        if entity in ENTITIES and not options.infer_declared:
            return ENTITIES[entity].columns
        table = self.bronze.table(table_name(entity))
        if table.exists() and (table.partitioning is None or table.partitioning.derive):
            return dict(table.read().drop(INGESTED_AT, *LINEAGE_COLUMNS).dtypes)
        columns = infer_schemas(
            self.area.opening_lines([entity], options.inference_sample)
        ).get(entity, [])
        names = (
            _ESCAPE_PREFIX + name if _RESERVED_NAME_PATTERN.fullmatch(name) else name
            for name in lowercase_names(n for n, _ in columns)
        )
        return dict(zip(names, (data_type for _, data_type in columns)))

    def _load(
        self, entity: str, options: LoadOptions, max_batches: int | None = None
    ) -> DataFrame | None:
        schema = self._schema(entity, options)
        if not schema:
            _log.warning(
                "cannot load %s, which has neither a declared schema nor an opening file",
                entity,
            )
            return None
        start_query = partial(self._start, entity, schema, options)
        checkpoint_dir = join_path(self.checkpoint_dir, table_name(entity))
        if max_batches is None:
            start_query(StreamRun(checkpoint_dir)).awaitTermination()
        for _ in range(max_batches or 0):
            run_one_batch(start_query, checkpoint_dir)
        _log.info("loaded the new files of %s", entity)
        self.bronze.table(table_name(entity)).refresh()
        return read_bronze(self.bronze, entity)

    def _start(
        self,
        entity: str,
        schema: Mapping[str, str],
        options: LoadOptions,
        run: StreamRun,
    ) -> StreamingQuery:
        table = self.bronze.table(table_name(entity))
        # An inferred schema may be missing the partition source column or assign it a different type.
        if (partitioning := table.partitioning) and partitioning.source not in schema:
            table = replace(table, partitioning=None)
        elif partitioning and partitioning.column in schema:
            schema = {**schema, partitioning.column: partitioning.data_type}

        stream_df = self.area.stream(
            entity, schema, _SOURCE_FILE, options.max_files_per_batch
        )
        ingested_at = instant_to_ntz(current_timestamp())
        if options.arrivals is not None:
            arrivals_df = options.arrivals.where(col("entity") == entity).select(
                "file_name", "landed_at"
            )
            stream_df = lookup(
                stream_df, arrivals_df.toDF(_SOURCE_FILE, _LANDED_AT), _SOURCE_FILE
            )
            ingested_at = coalesce(_LANDED_AT, ingested_at)
        stream_df = stream_df.withColumns(
            {**_build_lineage_columns(options), INGESTED_AT: ingested_at}
        ).drop(_SOURCE_FILE, _LANDED_AT)
        return (
            _append_to_plain_table(stream_df, table, run)
            if options.rewritable
            else run.append(stream_df, table)
        )
