"""Storage targets: catalog tables and path-based datasets."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spokehouse.functions.literals import sql_literal
from spokehouse.functions.names import quoted
from spokehouse.operators.joins import union_all
from spokehouse.storage import filesystem, swap
from spokehouse.storage.partitioning import Partitioning

_log = logging.getLogger(__name__)

# Table formats with native transactions and MERGE support. Their packages must be on the cluster's classpath.
TRANSACTIONAL_FORMATS = ("delta", "iceberg")

# Left behind when a cluster dies mid-write. Spark then refuses to create a table in the non-empty directory.
_UNCOMMITTED_OUTPUT = "_temporary"

# Metadata log of a streaming file sink. Readers rely on its file list, so only the sink may modify the files.
_SINK_LOG = "_spark_metadata"

# Spark error conditions for a plain directory and a streaming sink directory that contain no data files.
_NO_DATA_FILES_ERRORS = ("UNABLE_TO_INFER_SCHEMA", "_LEGACY_ERROR_TEMP_1134")


class SchemaMismatchError(ValueError):
    """Raised when replacement data has different columns or types than the existing table."""


class Target(ABC):
    """Base class for tables and directories. Reads have no side effects, and a failed write job changes no data."""

    spark: SparkSession
    partitioning: Partitioning | None
    format: str

    @property
    @abstractmethod
    def identifier(self) -> str:
        """The target's SQL identifier."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the target exists. Lookup errors are raised rather than treated as a missing target."""

    @abstractmethod
    def partition_columns(self) -> list[str]:
        """Return the actual partition columns of the existing target."""

    @abstractmethod
    def folder(self) -> str:
        """Return the storage location of the existing target."""

    @abstractmethod
    def create(self, df: DataFrame) -> None:
        """Create the target from ``df``. Fails if the target already exists."""

    @abstractmethod
    def append(self, df: DataFrame, partitions: Collection | None = None) -> None:
        """Append rows without modifying existing files, creating the target if it does not exist.

        Passing the destination ``partitions``, if known, may avoid a shuffle.
        """

    @abstractmethod
    def scan(self) -> DataFrame:
        """Read all rows, including partition columns."""

    @abstractmethod
    def _swap(self, df: DataFrame) -> None:
        """Perform the storage-specific overwrite for :meth:`swap_in`."""

    @abstractmethod
    def _clear(self, partition: object) -> None:
        """Truncate an existing partition."""

    @property
    def transactional(self) -> bool:
        """Whether the format supports MERGE natively."""
        return self.format in TRANSACTIONAL_FORMATS

    def is_placed_by(self, keys: Collection[str]) -> bool:
        """Return whether the given columns determine a row's partition."""
        return self.partitioning is not None and set(self.partitioning.sources) <= set(
            keys
        )

    def partitions_of(self, *dfs: DataFrame) -> list[set]:
        """Return each DataFrame's distinct partition values. Collects at most one row per partition and DataFrame."""
        partition = self.partitioning.value() if self.partitioning else lit(0)
        tagged_df = union_all(
            df.select(lit(index).alias("frame"), partition.alias("partition"))
            for index, df in enumerate(dfs)
        )
        rows = tagged_df.distinct().collect()
        return [
            {row.partition for row in rows if row.frame == index}
            for index in range(len(dfs))
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the target, optionally pruned to the given partitions."""
        df = self.scan()
        if self.partitioning and partitions is not None:
            df = df.where(self.partitioning.among(partitions))
        return self._visible(df)

    def rewrite(
        self, df: DataFrame, to_overwrite: Collection = (), to_truncate: Collection = ()
    ) -> None:
        """Overwrite the target with ``df``, which may be derived from the target itself.

        For a partitioned target, the ``to_overwrite`` partitions are replaced, then the ``to_truncate`` partitions are
        truncated; all others are untouched. A failure between the two steps may leave stale rows but never loses data.
        """
        if to_overwrite or not self.partitioning:
            self.swap_in(self._arranged(df, to_overwrite))
        else:
            self.check_rewritable()
        for partition in to_truncate:
            self._clear(partition)
        _log.info("rewrote %s", self.identifier)

    def replace_partitions(self, df: DataFrame, partitions: Collection | None) -> None:
        """Overwrite ``partitions`` (all if ``None``), creating the target if needed. ``df`` may be evaluated twice."""
        if not self.exists():
            self.create(df)
        elif self.partitioning is None:
            self.rewrite(df)
        elif partitions is None or partitions:
            incoming_partitions, existing_partitions = self.partitions_of(
                df, self.read(partitions)
            )
            self.rewrite(
                df, incoming_partitions, existing_partitions - incoming_partitions
            )

    def swap_in(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole target if it is unpartitioned.

        ``df`` must have the columns returned by :meth:`scan` and is written without repartitioning.
        """
        if self.transactional:
            raise ValueError(
                f"only {self.format} itself may change the files of {self.identifier}"
            )
        self.check_rewritable()
        self._swap(df)

    def check_rewritable(self) -> None:
        """Refuse a target that is the output of a streaming sink."""
        if filesystem.exists(
            self.spark, filesystem.join_path(self.folder(), _SINK_LOG)
        ):
            raise ValueError(
                f"{self.identifier} belongs to a streaming sink, which alone may change its files"
            )

    def _visible(self, df: DataFrame) -> DataFrame:
        return self.partitioning.hide(df) if self.partitioning else df

    def _load(self, folder: str) -> DataFrame:
        """Read a directory using the declared partition column types instead of those inferred from paths."""
        path = filesystem.escape_glob(folder)
        df = self.spark.read.load(path, self.format)
        levels = self.partitioning.levels if self.partitioning else []
        inferred_types = dict(df.dtypes)
        casts = {
            level.column: df[quoted(level.column)].cast(level.data_type)
            for level in levels
            if inferred_types.get(level.column, level.data_type) != level.data_type
        }
        return (
            self.spark.read.load(path, self.format, df.withColumns(casts).schema)
            if casts
            else df
        )

    def _arranged(
        self, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        return self.partitioning.arrange(df, partitions) if self.partitioning else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.format)
        return (
            writer.partitionBy(*self.partitioning.columns)
            if self.partitioning
            else writer
        )

    def _partition_folder(self, folder: str, partition: object) -> str:
        levels = self.partitioning.spelled(partition).items()
        return filesystem.join_path(
            folder, *(filesystem.partition_name(self.spark, *level) for level in levels)
        )

    def _leave_schema(self, df: DataFrame, folder: str) -> None:
        """Persist the schema in an empty file if needed, since an empty partitioned write produces no data files."""
        if (
            self.partitioning
            and not self.transactional
            and not filesystem.find_any_entry(self.spark, folder)
        ):
            df.drop(*self.partitioning.columns).limit(0).write.save(
                self._partition_folder(folder, None), self.format
            )


@dataclass(frozen=True)
class Table(Target):
    """A catalog table: external if ``location`` is set, otherwise managed."""

    spark: SparkSession
    name: str
    partitioning: Partitioning | None = None
    format: str = "parquet"
    location: str | None = None

    @property
    def identifier(self) -> str:
        return self.name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def partition_columns(self) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]

    def details(self, partition_clause: str = "") -> dict[str, str]:
        """Return the detailed ``DESCRIBE EXTENDED`` metadata for the table or the given partition."""
        rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {partition_clause}"
        ).collect()
        details = list(dropwhile(lambda row: not row[0].startswith("# Detailed"), rows))
        return {row[0]: row[1] for row in reversed(details)}

    def folder(self) -> str:
        return self.details()["Location"]

    def create(self, df: DataFrame) -> None:
        self._save(df)

    def register(self, schema: StructType | None = None) -> None:
        """Register the files at ``location`` as an external table without copying them.

        If ``schema`` is omitted, it is inferred from the files; a location with no data files is then not registered.
        """
        if self.transactional:
            self.spark.catalog.createTable(self.name, self.location, self.format)
            return
        try:
            schema = schema or self._load(self.location).schema
        except AnalysisException as error:
            if error.getCondition() in _NO_DATA_FILES_ERRORS:
                return
            raise
        create_sql = f"CREATE TABLE {self.name} ({schema.toDDL()}) USING {self.format}"
        if self.partitioning is None or self.partitioning.column not in schema.names:
            self.spark.sql(f"{create_sql} LOCATION {sql_literal(self.location)}")
            return
        # Start from an empty directory: over streaming sink output, Spark would infer partition types from the paths.
        empty_dir = filesystem.join_path(self.location, "_empty")
        filesystem.make_folder(self.spark, empty_dir)
        columns = ", ".join(map(quoted, self.partitioning.columns))
        self.spark.sql(
            f"{create_sql} PARTITIONED BY ({columns}) LOCATION {sql_literal(empty_dir)}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_literal(self.location)}"
        )
        self.spark.catalog.recoverPartitions(self.name)

    def append(self, df: DataFrame, partitions: Collection | None = None) -> None:
        if not self.exists():
            self._save(df, partitions)
            return
        self._in_table_order(self._arranged(df, partitions)).write.insertInto(self.name)
        self.refresh()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the rows appended to the table."""
        return self._visible(self.spark.readStream.table(self.name))

    def refresh(self) -> None:
        """Invalidate the cached file listing, which misses writes that streaming queries make in their own sessions."""
        self.spark.catalog.refreshTable(self.name)

    def check_schema(self, df: DataFrame) -> None:
        """Raise :class:`SchemaMismatchError` if the table exists and its columns or types differ from ``df``."""
        if self.exists() and (schema_diff := set(self.read().dtypes) ^ set(df.dtypes)):
            columns = ", ".join(sorted({name for name, _ in schema_diff}))
            raise SchemaMismatchError(
                f"replacing {self.name} would change its schema in: {columns}"
            )

    def replace(self, df: DataFrame) -> DataFrame:
        """Create or fully overwrite the table and return its contents. Schema changes are rejected."""
        self.check_schema(df)
        self.replace_partitions(df, None)
        return self.read()

    def rewrite(
        self, df: DataFrame, to_overwrite: Collection = (), to_truncate: Collection = ()
    ) -> None:
        if self.transactional:
            condition = (
                self.partitioning.among({*to_overwrite, *to_truncate})
                if self.partitioning
                else lit(True)
            )
            self._arranged(df).writeTo(self.name).overwrite(condition)
            self.refresh()
        else:
            super().rewrite(df, to_overwrite, to_truncate)

    def _swap(self, df: DataFrame) -> None:
        df = self._in_table_order(df)
        if self.partitioning:
            swap.swap_partitions(df, self.name)
        else:
            swap.swap_folder(
                df.to(self.scan().schema),
                self.folder(),
                self.format,
                self.name.rpartition(".")[0],
            )
        self.refresh()

    def scan(self) -> DataFrame:
        return self.spark.table(self.name)

    def _clear(self, partition: object) -> None:
        partition_spec = self.partitioning.spelled(partition)
        levels = (
            f"{quoted(name)} = {sql_literal(value)}"
            for name, value in partition_spec.items()
        )
        folder = self.details(f"PARTITION ({', '.join(levels)})")["Location"]
        swap.write_empty_file(
            self.scan().drop(*self.partitioning.columns), folder, self.format
        )
        self.refresh()

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        return df.select(*map(quoted, self.scan().columns))

    def _save(self, df: DataFrame, partitions: Collection | None = None) -> None:
        writer = self._writer(self._arranged(df, partitions))
        if self.location:
            abandoned = filesystem.contains_only(
                self.spark, self.location, _UNCOMMITTED_OUTPUT
            )
            writer.option("path", self.location).saveAsTable(
                self.name, mode="overwrite" if abandoned else "error"
            )
            self._leave_schema(df, self.location)
        else:
            writer.saveAsTable(self.name)


@dataclass(frozen=True)
class Folder(Target):
    """A path-based dataset, optionally partitioned, that is not registered in a catalog."""

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None
    format: str = "parquet"

    @property
    def identifier(self) -> str:
        return f"{self.format}.{quoted(self.path)}"

    def exists(self) -> bool:
        return filesystem.find_any_entry(self.spark, self.path) is not None

    def partition_columns(self) -> list[str]:
        return filesystem.partition_columns(self.spark, self.path)

    def folder(self) -> str:
        return self.path

    def create(self, df: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} is not empty")
        self.append(df)
        self._leave_schema(df, self.path)

    def append(self, df: DataFrame, partitions: Collection | None = None) -> None:
        self._writer(self._arranged(df, partitions)).save(self.path, mode="append")

    def _swap(self, df: DataFrame) -> None:
        if self.partition_columns() != (
            self.partitioning.columns if self.partitioning else []
        ):
            raise ValueError(f"{self.path} was opened with another layout than it has")
        if self.partitioning:
            self._writer(df).option("partitionOverwriteMode", "dynamic").save(
                self.path, mode="overwrite"
            )
        else:
            swap.swap_folder(df, self.path, self.format)

    def scan(self) -> DataFrame:
        return self._load(self.path)

    def _clear(self, partition: object) -> None:
        folder = self._partition_folder(self.path, partition)
        swap.write_empty_file(
            self.scan().drop(*self.partitioning.columns), folder, self.format
        )
