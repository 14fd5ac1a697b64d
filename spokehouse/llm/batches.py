"""Apply vectorised kernels to DataFrame text columns in size-bounded slices."""

from __future__ import annotations

import ctypes
import platform
import weakref
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Kernels use tens of bytes of memory per byte of text, so this keeps a Python worker at about 100 MB.
SLICE_BYTES = 1 << 20
ROW_BYTES = 64
# Sending a batch to Python creates several copies, all outside the heap memory that Spark tracks.
BATCH_BYTES = 2 * SLICE_BYTES

Kernel = Callable[[pa.Array], Mapping[str, Any]]

_LIBRARY = Path(__file__).parents[1]
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``SLICE_BYTES`` over a string or list array. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    slice_ids = (
        (np.cumsum(sizes) - sizes) * round(sizes.sum() / SLICE_BYTES) // sizes.sum()
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def with_kernel_columns(
    df: DataFrame, input_column: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to ``input_column`` and add the columns in ``schema``, replacing any with the same name.

    The other columns never leave the JVM. The kernel is broadcast, so its lazily built lookup tables are reused by
    all tasks on a worker; it must hold no more than a model.
    """
    spark = df.sparkSession
    prepare_session(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)
    output_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                yield pa.RecordBatch.from_pydict(
                    broadcast_kernel.value(batch[chunk]), output_schema
                ).to_struct_array()
        release_free_memory()

    output_struct = arrow_udf(apply_kernel, schema)(input_column)
    return df.withColumns({name: output_struct[name] for name in output_schema.names})


def prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit unless one is configured, and distribute the library to the executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    _distribute_library(spark)


def release_free_memory() -> None:
    """Release unused memory to the OS. Workers are reused, and each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it does not need to be installed on them."""
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _LIBRARY.is_dir():
        return
    path = Path(SparkFiles.getRootDirectory(), "spokehouse-code", "spokehouse-code.zip")
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for module in sorted(_LIBRARY.rglob("*.py")):
            archive.writestr(
                zipfile.ZipInfo(module.relative_to(_LIBRARY.parent).as_posix()),
                module.read_bytes(),
            )
    sc.addPyFile(str(path))
    _contexts_with_library.add(sc)
