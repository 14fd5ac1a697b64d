"""Checksums for comparing two datasets without joining them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64


def checksum(*columns: Column | str) -> Column:
    """Return an order-independent aggregate checksum. It differs for different rows, barring a 64-bit hash collision.

    Spark's hash skips nulls, so each column is followed by a null indicator.
    """
    hash_inputs = (expr for column in columns for expr in (column, isnull(column)))
    return F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))
