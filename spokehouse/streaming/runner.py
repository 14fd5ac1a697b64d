"""Start streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokehouse.storage import filesystem
from spokehouse.storage.targets import Table

_POLL_SECONDS = 0.01
# The first micro-batch runs immediately; this very long interval prevents a second one from triggering.
_SINGLE_BATCH_TRIGGER_INTERVAL = "365000 days"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming job.

    Attributes:
        checkpoint_dir: Checkpoint location. A job restarted with the same directory resumes where it left off.
        interval: Processing-time trigger interval for a long-running job, such as ``"1 minute"``. If omitted, the job
            processes all available data and stops, which suits scheduled runs.
    """

    checkpoint_dir: str
    interval: str | None = None

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. It must be idempotent because batches are replayed after a failure."""
        return (
            self._writer(stream)
            .outputMode("update")
            .foreachBatch(lambda batch_df, _: handler(batch_df))
            .start()
        )

    def append(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Append to ``table`` with exactly-once semantics. Each micro-batch becomes visible atomically on commit."""
        layout = table.partitioning
        writer = (
            self._writer(layout.arrange(stream)).partitionBy(layout.column)
            if layout
            else self._writer(stream)
        )
        if table.location:
            filesystem.make_folder(table.spark, table.location)
            writer = writer.option("path", table.location)
        return writer.toTable(table.name, table.format, "append")

    def was_interrupted(self, spark: SparkSession) -> bool:
        """Return whether the last run left an uncommitted micro-batch, which the next run will replay first."""
        offsets_dir, commits_dir = (
            filesystem.join_path(self.checkpoint_dir, log)
            for log in ("offsets", "commits")
        )
        batch_ids = (
            filesystem.list_names(spark, offsets_dir)
            if filesystem.exists(spark, offsets_dir)
            else []
        )
        return bool(batch_ids) and not filesystem.exists(
            spark, filesystem.join_path(commits_dir, max(batch_ids, key=int))
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint_dir)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


def run_one_batch(
    start_query: Callable[[StreamRun], StreamingQuery], checkpoint_dir: str
) -> None:
    """Start a query, let it commit exactly one micro-batch if data is available, and stop it."""
    query = start_query(StreamRun(checkpoint_dir, _SINGLE_BATCH_TRIGGER_INTERVAL))
    try:
        while not query.awaitTermination(_POLL_SECONDS) and not query.status[
            "message"
        ].startswith("Waiting"):
            continue
    finally:
        query.stop()
