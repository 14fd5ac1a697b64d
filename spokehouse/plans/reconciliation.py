"""Reconcile stored tables against their source tables.

Detects partially failed runs, stale layers and manually edited tables.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    least,
    lit,
    struct,
    zeroifnull,
)

from spokehouse.cleaning.clean import clean_latest_records
from spokehouse.entities import ENTITIES, PROCESSED_AT
from spokehouse.functions.checksums import checksum
from spokehouse.functions.names import quoted
from spokehouse.ingest.load import read_records
from spokehouse.lakehouse import Lakehouse
from spokehouse.marts.star import SNAPSHOT_AT
from spokehouse.operators.joins import union_all
from spokehouse.plans.layers import (
    KPI_KEYS,
    build_kpi_tables,
    read_silver,
    build_star_tables,
)

# Floating-point differences caused by summation order are well within these tolerances.
_RELATIVE_TOLERANCE = 1e-9
_ABSOLUTE_TOLERANCE = 1e-5


def reconcile(house: Lakehouse) -> DataFrame:
    """Return one row per silver and gold table with ``expected_rows``, ``stored_rows`` and an ``agrees`` flag.

    A silver table must match the latest cleaned bronze records, and a gold table the rows derived from its sources.
    All columns except run timestamps are compared.
    """
    bronze = house.bronze.create()
    silver = read_silver(house)
    gold = house.gold.create()
    cleaned = {
        name: clean_latest_records(read_records(bronze, name), entity)
        for name, entity in ENTITIES.items()
    }
    derived = build_star_tables(silver) | build_kpi_tables(
        gold.read("fact_sales"), silver
    )
    results = {
        ("silver", name): reconcile_table(df, silver[name])
        for name, df in cleaned.items()
    }
    results |= {
        ("gold", name): reconcile_table(df, gold.read(name), KPI_KEYS.get(name))
        for name, df in derived.items()
    }
    return union_all(
        result.select(lit(layer).alias("layer"), lit(name).alias("table_name"), "*")
        for (layer, name), result in results.items()
    )


def reconcile_table(
    expected: DataFrame, stored: DataFrame, group_key: str | None = None
) -> DataFrame:
    """Compare two DataFrames and return one row with ``expected_rows``, ``stored_rows`` and ``agrees``.

    Each side is reduced to a checksum of its exact values without shuffling full rows. In a table aggregated by
    ``group_key``, double columns are sums whose rounding varies between runs, so they are compared per key with a
    tolerance.
    """
    dtypes = dict(expected.drop(PROCESSED_AT, SNAPSHOT_AT).dtypes)
    keys = [group_key] if group_key else []
    sum_cols = [
        name for name, dtype in dtypes.items() if group_key and dtype == "double"
    ]
    digest = struct(
        count("*").alias("rows"),
        checksum(*(quoted(name) for name in dtypes if name not in sum_cols)).alias(
            "checksum"
        ),
        *(F.sum(quoted(name)).alias(name) for name in sum_cols),
    )
    sides = {"expected": expected, "stored": stored}
    digests = union_all(
        df.groupBy(*keys).agg(digest.alias(side)) for side, df in sides.items()
    )
    expected_digest = col("expected")
    stored_digest = col("stored")
    checks = [
        expected_digest[name].eqNullSafe(stored_digest[name])
        for name in ("rows", "checksum")
    ]
    checks += [
        _is_close(expected_digest[name], stored_digest[name]) for name in sum_cols
    ]
    return (
        digests.groupBy(*keys)
        .agg(*(first(side, ignorenulls=True).alias(side) for side in sides))
        .agg(
            *(
                zeroifnull(F.sum(f"{side}.rows")).alias(f"{side}_rows")
                for side in sides
            ),
            (count_if(~reduce(and_, checks)) == 0).alias("agrees"),
        )
    )


def _is_close(expected: Column, actual: Column) -> Column:
    tolerance = _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * least(
        F.abs(expected), F.abs(actual)
    )
    return expected.eqNullSafe(actual) | (
        F.abs(expected - actual) <= tolerance
    ).eqNullSafe(True)
