"""Metadata operations on Spark's configured file system. These helpers never read or write file contents."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def join_path(directory: str, *names: str) -> str:
    """Append path segments to ``directory``, which may be a URI."""
    return "/".join([directory.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which take glob patterns."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``. Errors other than a missing path propagate."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    fs, hadoop_path = resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(
    spark: SparkSession, directory: str, *, folders_only: bool = False
) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries."""
    fs, hadoop_path = resolve(spark, directory)
    entries = (
        entry
        for entry in fs.listStatus(hadoop_path)
        if not folders_only or entry.isDirectory()
    )
    return sorted(
        name for entry in entries if not is_hidden(name := entry.getPath().getName())
    )


def find_any_entry(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any non-hidden entry, or ``None`` if the directory is empty or missing."""
    entry = _find_any_status(spark, directory)
    return entry and entry.getPath().toString()


def find_any_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the name of any non-hidden file in a directory or its partitions."""
    segments, is_file = _find_any_leaf_path(spark, directory)
    return segments[-1] if is_file else None


def partition_columns(spark: SparkSession, directory: str) -> list[str]:
    """Infer the partition columns from the subdirectory names under ``directory``."""
    segments, is_file = _find_any_leaf_path(spark, directory)
    return [
        unquote(segment.partition("=")[0])
        for segment in segments[: len(segments) - is_file]
    ]


def partition_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the directory name that Spark uses for a partition."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def _find_any_status(spark: SparkSession, directory: str):
    fs, hadoop_path = resolve(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return next(
        (entry for entry in entries if not is_hidden(entry.getPath().getName())), None
    )


def _find_any_leaf_path(spark: SparkSession, directory: str) -> tuple[list[str], bool]:
    """Return the path segments from a directory to an arbitrary leaf, and whether that leaf is a file."""
    segments = []
    while entry := _find_any_status(spark, join_path(directory, *segments)):
        segments.append(entry.getPath().getName())
        if not entry.isDirectory():
            return segments, True
    return segments, False


def contains_only(spark: SparkSession, directory: str, name: str) -> bool:
    """Return whether a directory exists and ``name`` is its only entry."""
    fs, hadoop_path = resolve(spark, directory)
    return (
        exists(spark, join_path(directory, name))
        and len(fs.listStatus(hadoop_path)) == 1
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. The destination must not exist, but its parent directory must."""
    fs, source_path = resolve(spark, source)
    _, destination_path = resolve(spark, destination)
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"cannot move {source} to {destination}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, as Spark reports file paths, and without a trailing slash."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Make ``path`` absolute. The catalog would resolve a relative path against its warehouse directory."""
    return path if path.startswith("/") else qualify_path(spark, path)
