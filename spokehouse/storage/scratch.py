"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import session_setting
from spokehouse.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_workspaces: list[ExitStack] = []


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="spokehouse-")


@contextmanager
def workspace() -> Iterator[None]:
    """On exit, clean up all scratch directories and isolated schemas that this process created inside the block.

    Lazy results depend on these, so write or collect them inside the block.
    """
    with ExitStack() as cleanup_stack:
        _workspaces.append(cleanup_stack)
        cleanup_stack.callback(_workspaces.remove, cleanup_stack)
        yield


def register_workspace_cleanup(cleanup: Callable[[], object]) -> None:
    """Register ``cleanup`` to run when the innermost :func:`workspace` exits, if one is active."""
    if _workspaces:
        _workspaces[-1].callback(cleanup)


class Scratch:
    """A unique directory for intermediate results, under the scratch root or hidden ``within`` another directory.

    As a context manager, it deletes the directory on success and keeps it on failure.
    Otherwise, the directory remains until its :func:`workspace` exits, because a lazy result may still read from it.
    """

    def __init__(self, spark: SparkSession, within: str | None = None):
        name = f"spokehouse-{uuid.uuid4().hex}"
        self._spark = spark
        self._folder = filesystem.join_path(
            within or get_scratch_root(spark), f"_{name}" if within else name
        )
        register_workspace_cleanup(self.release)

    def path(self, name: str) -> str:
        """Return a path inside the scratch directory."""
        return filesystem.join_path(self._folder, name)

    def stage(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back.

        This truncates lineage in a way that survives executor loss, avoids recomputation for multiple readers, and
        gives the planner accurate size statistics. Filters on ``partition_by`` benefit from partition pruning.
        """
        path = self.path(uuid.uuid4().hex)
        rows.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete the scratch directory. DataFrames staged in it can no longer be read."""
        fs, hadoop_path = filesystem.resolve(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.release()


class IterationStager:
    """Stages results for a loop in which each iteration reads only the previous one. Only the latest is retained."""

    def __init__(self):
        self._latest: Scratch | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage this iteration's result, then delete the previous one."""
        previous, self._latest = self._latest, Scratch(rows.sparkSession)
        staged_df = self._latest.stage(rows)
        if previous:
            previous.release()
        return staged_df


def stage(rows: DataFrame) -> DataFrame:
    """Stage rows that a lazily evaluated result depends on."""
    return Scratch(rows.sparkSession).stage(rows)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of waiting for garbage collection.

    A job that stages every step then needs disk space for only its largest shuffle rather than all shuffles combined.
    """
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
