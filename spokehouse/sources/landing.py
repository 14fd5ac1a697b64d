"""The landing area: one directory of CSV files per entity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from spokehouse.functions.cells import try_cast_cell
from spokehouse.functions.dates import instant_to_ntz
from spokehouse.functions.names import quoted
from spokehouse.storage import filesystem

_CSV_DIALECT = {"header": "true", "escape": '"', "recursiveFileLookup": "true"}

# Disable quoting and use a delimiter that cannot occur within a line, so the reader returns each record's raw text.
_RAW_LINE_OPTIONS = {
    "header": "true",
    "quote": "",
    "sep": "\r",
    "recursiveFileLookup": "true",
}

_EXTENSION = ".csv"
_LINE_SCHEMA = "entity string, file_name string, line_text string"
_SAMPLE_STEPS = 1_000_000


def initial_file_name(entity: str) -> str:
    """Return the file name of an entity's initial full export. Later files are incremental."""
    return entity + _EXTENSION


def is_initial_file() -> Column:
    """Return a predicate for rows whose ``file_name`` is the initial export of their ``entity``."""
    return col("file_name") == concat("entity", lit(_EXTENSION))


@dataclass(frozen=True)
class CsvLines:
    """Raw CSV lines, with the columns ``entity``, ``file_name`` and ``line_text``.

    Attributes:
        headers: The first line of every file.
        records: All other non-empty lines.
    """

    headers: DataFrame
    records: DataFrame


@dataclass(frozen=True)
class LandingArea:
    """Reads source files stored at ``<folder>/<entity>/<file name>``.

    A large export may also be a directory of that name containing part files, each with a header, as produced by
    Spark and other parallel writers. A writer that delivers many files at once may put them in a separate directory,
    partitioned by file name: ``<folder>/<entity>/<any name>/file_name=<file name>``.
    """

    spark: SparkSession
    folder: str

    def entities(self) -> list[str]:
        """List all entities that have a directory, including undeclared ones."""
        return filesystem.list_names(self.spark, self.folder, folders_only=True)

    def stream(
        self,
        entity: str,
        columns: Mapping[str, str],
        file_name_column: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> DataFrame:
        """Read an entity's records as a stream with the given column names and types.

        Fields map to columns by position, regardless of the header. Extra fields are ignored; missing, empty, ``NULL``
        and uncastable values become null. If ``file_name_column`` is set, that column holds the source file name.
        """
        raw_schema = StructType([StructField(name, StringType()) for name in columns])
        reader = self.spark.readStream.schema(raw_schema).options(**_CSV_DIALECT)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # By default Spark permanently skips files over a week older than the newest one, which can affect copied files.
        raw_df = reader.option("maxFileAge", "36500d").csv(self._pattern(entity))
        typed_cols = [
            try_cast_cell(col(quoted(name)), dtype).alias(name)
            for name, dtype in columns.items()
        ]
        return raw_df.select(
            *typed_cols,
            *([self._file_name().alias(file_name_column)] if file_name_column else []),
        )

    def arrivals(self) -> DataFrame:
        """Return each file's ``entity``, ``file_name`` and modification time (``landed_at``) without opening it."""
        listing_df = self.spark.read.load(
            self._pattern(), "binaryFile", recursiveFileLookup=True
        )
        files_df = listing_df.select(
            self._path_segment(0),
            self._file_name(),
            instant_to_ntz(col("modificationTime")),
        )
        parts_df = files_df.toDF("entity", "file_name", "landed_at")
        return parts_df.groupBy("entity", "file_name").agg(
            F.min("landed_at").alias("landed_at")
        )

    def lines(self) -> CsvLines:
        """Read the raw lines of all files."""
        return self._lines([self._pattern(entity) for entity in self.entities()])

    def opening_lines(
        self, entities: list[str] | None = None, sample: float | None = None
    ) -> CsvLines:
        """Read the raw lines of each entity's initial export, optionally sampling the records.

        Sampling uses a hash of each record's text, so it does not depend on how the files are split.
        """
        patterns = []
        for entity in self.entities() if entities is None else entities:
            partition = filesystem.partition_name(
                self.spark, "file_name", initial_file_name(entity)
            )
            patterns.append(self._pattern(entity, initial_file_name(entity)))
            patterns.append(
                filesystem.join_path(
                    self._pattern(entity), "*", filesystem.escape_glob(partition)
                )
            )
        return self._lines(
            [
                pattern
                for pattern in patterns
                if filesystem.matches_any(self.spark, pattern)
            ],
            sample,
        )

    def _lines(self, patterns: list[str], sample: float | None = None) -> CsvLines:
        if not patterns:
            empty_df = self.spark.createDataFrame([], _LINE_SCHEMA)
            return CsvLines(empty_df, empty_df)
        file_cols = self._path_segment(0).alias("entity"), self._file_name().alias(
            "file_name"
        )
        raw_df = (
            self.spark.read.schema("line_text string")
            .options(**_RAW_LINE_OPTIONS)
            .csv(patterns)
        )
        records_df = raw_df.select(*file_cols, "line_text")
        if sample is not None:
            records_df = records_df.where(
                pmod(xxhash64("line_text"), lit(_SAMPLE_STEPS)) < sample * _SAMPLE_STEPS
            )

        text_df = self.spark.read.text(patterns, recursiveFileLookup=True)
        first_splits_df = text_df.where(col("_metadata.file_block_start") == 0).select(
            struct("_metadata.file_path").alias("_metadata"),
            "value",
            monotonically_increasing_id().alias("row"),
        )
        headers_df = (
            first_splits_df.groupBy("_metadata")
            .agg(min_by("value", "row").alias("line_text"))
            .groupBy(*file_cols)
            .agg(F.min("line_text").alias("line_text"))
        )
        return CsvLines(headers_df, records_df)

    def _pattern(self, *names: str) -> str:
        return filesystem.escape_glob(filesystem.join_path(self.folder, *names))

    def _file_name(self) -> Column:
        segment = self._path_segment(2)
        partition_value = _decode_file_name(substring_index(segment, "=", -1))
        return when(segment.startswith("file_name="), partition_value).otherwise(
            self._path_segment(1)
        )

    def _path_segment(self, level: int) -> Column:
        """Return the segment of a row's source file path at ``level``, where 0 is the entity directory."""
        position = (
            filesystem.qualify_path(self.spark, self.folder).count("/") + 2 + level
        )
        return _decode_file_name(
            substring_index(
                substring_index("_metadata.file_path", "/", position), "/", -1
            )
        )


def _decode_file_name(name: Column) -> Column:
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
