"""Replay a table's history into a streaming job, for backfills and test runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, when, xxhash64

from spokehouse.concurrency import run_steps_concurrently
from spokehouse.functions.names import quoted
from spokehouse.storage import filesystem
from spokehouse.storage.scratch import Scratch

DEFAULT_BATCHES = 3

# Accuracy for percentile_approx. Batches are balanced to within a relative error of about 1 / accuracy.
_QUANTILE_ACCURACY = 100


class Replay:
    """Splits rows into similarly sized batches by arrival time and releases them to a stream one at a time.

    Attributes:
        stream: A file stream of the rows released so far.
    """

    def __init__(
        self, rows: DataFrame, arrival_column: str, num_batches: int = DEFAULT_BATCHES
    ):
        self._spark = rows.sparkSession
        scratch = Scratch(self._spark)
        self._inbox = scratch.path("released")
        self._waiting = [scratch.path(f"batch-{i}") for i in range(num_batches)]
        batches = zip(
            _split_by_arrival(rows, arrival_column, num_batches), self._waiting
        )
        run_steps_concurrently(
            self._spark,
            *(partial(batch_df.write.parquet, path) for batch_df, path in batches),
        )
        filesystem.make_folder(self._spark, self._inbox)
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            self._inbox, recursiveFileLookup=True
        )

    @property
    def remaining(self) -> int:
        """The number of batches not yet released."""
        return len(self._waiting)

    def release(self) -> DataFrame:
        """Move the next batch into the stream's input directory and return the stream."""
        batch_path = self._waiting.pop(0)
        filesystem.move(
            self._spark,
            batch_path,
            filesystem.join_path(self._inbox, batch_path.rpartition("/")[2]),
        )
        return self.stream


def _split_by_arrival(
    rows: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split rows at arrival time quantiles, which avoids a shuffle and lets each batch skip other batches' files.

    Rows exactly on a boundary are assigned to either side by hash. Rows with a null arrival time go to the first batch.
    """
    time = col(arrival_column)
    dtype = rows.schema[arrival_column].dataType
    quantiles = percentile_approx(
        time, [i / num_batches for i in range(num_batches + 1)], _QUANTILE_ACCURACY
    )
    quantile_values = rows.agg(quantiles.cast("array<string>")).first()[0] or [None] * (
        num_batches + 1
    )
    bounds = [lit(bound).cast(dtype) for bound in quantile_values]
    base_index = sum(((time > bound).cast("int") for bound in bounds[1:-1]), lit(0))
    ties = sum(((time == bound).cast("int") for bound in bounds[1:-1]), lit(0))
    batch_index = base_index + when(
        ties > 0, pmod(xxhash64(*map(quoted, rows.columns)), ties + 1)
    ).otherwise(0)
    predicates = [
        time.between(*bounds[i : i + 2]) & (batch_index == i)
        for i in range(num_batches)
    ]
    return [
        rows.where(predicate)
        for predicate in (predicates[0] | time.isNull(), *predicates[1:])
    ]
