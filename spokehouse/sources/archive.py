"""Read and restore CSV files archived in a table with one row per line."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.functions.dates import wall_time
from spokehouse.operators.joins import lookup
from spokehouse.sources.landing import CsvLines, LandingArea
from spokehouse.storage import filesystem
from spokehouse.storage.scratch import Scratch, stage

# Part files are sized so that each task writes a few of them, within these bounds.
MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 2_000_000
_PARTS_PER_TASK = 4

_FILE_KEY = ["entity", "file_name"]


class LineArchive:
    """CSV files stored as rows of ``entity``, ``file_name``, ``line_no``, ``line_text`` and ``landed_at``.

    Attributes:
        files: One row per file, with its ``entity``, ``file_name`` and ``landed_at`` timestamp.
    """

    def __init__(self, rows: DataFrame):
        self.files = stage(
            rows.groupBy(*_FILE_KEY).agg(
                F.min("line_no").alias("first_line"),
                F.max("line_no").alias("last_line"),
                F.count("*").alias("line_count"),
                F.min("landed_at").alias("landed_at"),
            )
        )
        lines_df = lookup(rows.drop("landed_at"), self.files, _FILE_KEY, "inner")
        self._lines = lines_df.withColumn(
            "is_header", col("line_no") == col("first_line")
        )

    def lines(self) -> CsvLines:
        """Read the headers and non-empty record lines directly from the archive table."""
        headers_df = self._lines.where("is_header")
        records_df = self._lines.where("NOT is_header AND line_text != ''")
        return CsvLines(
            headers_df.select(*_FILE_KEY, "line_text"),
            records_df.select(*_FILE_KEY, "line_text"),
        )

    def restore(
        self,
        expected: Collection[str] = (),
        cutoffs: Iterable[str | None] = (),
        lines_per_part: int | None = None,
    ) -> RestoredFiles:
        """Write the files to scratch storage, ready to be landed all at once or as of any of the ``cutoffs``.

        Each ``expected`` entity gets a directory even if it has no files. Large files are hash-partitioned into part
        files, each with a copy of the header, so that no single task has to write an entire export.
        """
        spark = self.files.sparkSession
        cutoffs = sorted(set(filter(None, cutoffs)))
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        file_count, line_count = self.files.agg(
            F.count("*"), zeroifnull(F.sum("line_count"))
        ).first()
        if lines_per_part is None:
            target_lines = line_count // (num_partitions * _PARTS_PER_TASK)
            lines_per_part = min(
                max(target_lines, MIN_LINES_PER_PART), MAX_LINES_PER_PART
            )

        cutoff_array = array(*map(wall_time, cutoffs)).cast("array<timestamp_ntz>")
        delivery_id = size(
            F.filter(cutoff_array, lambda cutoff: cutoff <= col("landed_at"))
        )
        is_header = col("is_header")
        text = col("line_text")
        part_count = ceil(col("line_count") / lines_per_part)
        record_part = array(pmod(xxhash64("line_no"), part_count))
        part_id = explode(
            when(is_header, sequence(lit(0), part_count - 1)).otherwise(record_part)
        )
        # Spark's CSV reader skips blank lines, so quote blank headers and whitespace-only records to preserve them.
        needs_quotes = text.rlike(r"\A[\x00-\x20]*\z") & (is_header | (text != ""))
        line = when(needs_quotes, concat(lit('"'), text, lit('"'))).otherwise(text)

        scratch = Scratch(spark)
        partition_cols = ["entity", "delivery", "file_name", "part"]
        (
            self._lines.select(
                *_FILE_KEY,
                delivery_id.alias("delivery"),
                part_id.alias("part"),
                "line_no",
                line.alias("value"),
            )
            .repartition(num_partitions, *_FILE_KEY, "part")
            .sortWithinPartitions(*partition_cols, "line_no")
            .drop("line_no")
            .write.partitionBy(*partition_cols)
            .text(scratch.path("waiting"))
        )
        return RestoredFiles(spark, scratch, expected, cutoffs, file_count)


class RestoredFiles:
    """Restored files staged for a move into a new landing area.

    An entity's files that landed between two consecutive cutoffs form one delivery and are moved as one directory.
    Files are never listed or moved individually.
    """

    def __init__(
        self,
        spark: SparkSession,
        scratch: Scratch,
        expected: Collection[str],
        cutoffs: list[str],
        count: int,
    ):
        self._spark = spark
        self._times = cutoffs
        self.count = count
        self.area = LandingArea(spark, scratch.path("landing"))
        entity_dirs = self._partitions(scratch.path("waiting"))
        invalid_names = [
            name for name in entity_dirs if "/" in name or filesystem.is_hidden(name)
        ]
        if invalid_names:
            raise ValueError(
                f"a landing area cannot hold folders named {', '.join(invalid_names)}"
            )
        self._waiting = {
            (entity, int(delivery_id)): path
            for entity, entity_dir in entity_dirs.items()
            for delivery_id, path in self._partitions(entity_dir).items()
        }
        filesystem.make_folder(spark, self.area.folder)
        for entity in {*expected, *entity_dirs}:
            filesystem.make_folder(
                spark, filesystem.join_path(self.area.folder, entity)
            )

    def land(self, before: str | None = None) -> LandingArea:
        """Move pending files into the landing area and return it, stopping at ``before`` (one of the cutoffs) if set."""
        max_delivery_id = self._times.index(before) if before else len(self._times)
        for entity, delivery_id in sorted(self._waiting):
            if delivery_id <= max_delivery_id:
                destination = filesystem.join_path(
                    self.area.folder, entity, f"delivery-{delivery_id}"
                )
                filesystem.move(
                    self._spark, self._waiting.pop((entity, delivery_id)), destination
                )
        return self.area

    def _partitions(self, parent_dir: str) -> dict[str, str]:
        """Map each partition value to its ``column=value`` directory under ``parent_dir``."""
        names = filesystem.list_names(self._spark, parent_dir)
        return {
            unquote(name.partition("=")[2]): filesystem.join_path(parent_dir, name)
            for name in names
        }
