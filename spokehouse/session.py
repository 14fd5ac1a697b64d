"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time for small micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run over all entities overflows the default codegen cache, which would force recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Active overrides: (session UUID, setting name) -> (reference count, original value).
_overrides: dict[tuple[str, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the default settings, overridden by ``settings``.

    Sizing (memory, shuffle partitions) and ``spark.checkpoint.dir`` are left to the cluster configuration. Results do
    not depend on these defaults, so jobs can also run on any other session.
    """
    builder = SparkSession.builder.appName("spokehouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Concurrent overrides are reference-counted; the last to exit restores it."""
    key = (spark._jsparkSession.sessionUUID(), name)
    with _overrides_lock:
        ref_count, original_value = _overrides.get(key) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _overrides[key] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop(key)
            if ref_count > 1:
                _overrides[key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
