"""Erase customer PII from every layer while preserving customer rows, sales and all totals."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnotnull, lit, to_date

from spokehouse.concurrency import run_concurrently
from spokehouse.entities import INGESTED_AT
from spokehouse.ingest.load import LINEAGE_COLUMNS
from spokehouse.lakehouse import Lakehouse
from spokehouse.storage.footprint import read_matching
from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Table
from spokehouse.storage.upsert import replace_rows

# Non-null values that cleaning produces for a customer whose string columns are all null.
_CLEANED_ERASURE_VALUES = {"full_name": ""}


def get_pii_tables(lakehouse: Lakehouse) -> dict[str, Table]:
    """Return the tables that contain customer PII, keyed by name."""
    return {
        "bronze_customers": lakehouse.bronze.create().table("customers"),
        "silver_customers": lakehouse.silver.create().table("customers"),
        "dim_customers": lakehouse.gold.create().table("dim_customers"),
        "customer_ltv": lakehouse.gold.table("customer_ltv"),
    }


def find_inactive_customers(
    raw_customers: DataFrame, orders: DataFrame, since: date
) -> DataFrame:
    """Return the ids of customers with no ingested record and no cleaned order on or after ``since``."""
    loads = raw_customers.select(
        "customer_id", to_date(INGESTED_AT).alias("day"), lit(True).alias("is_load")
    )
    activity = loads.union(
        orders.select("customer_id", "order_date", lit(False))
    ).where(isnotnull("customer_id"))
    customers = activity.groupBy("customer_id").agg(
        (bool_or("is_load") & (F.max("day") < since)).alias("inactive")
    )
    return customers.where("inactive").select("customer_id")


def erase_customers(lakehouse: Lakehouse, customer_ids: DataFrame) -> None:
    """Clear non-lineage string columns in all versions of the customers, so silver and gold match a rebuild from bronze.

    The files that contained the values are replaced, and the values are never staged. The job is idempotent and safe to
    retry after a failure. Bronze must have been loaded as rewritable; the landed CSV files are not modified.
    """
    tables = {
        name: table
        for name, table in get_pii_tables(lakehouse).items()
        if table.exists()
    }
    for table in tables.values():
        table.check_rewritable()
    with Scratch(lakehouse.bronze.spark) as scratch:
        ids = scratch.stage(customer_ids.select("customer_id").dropna().distinct())

        def erase_pii(table: Table) -> None:
            matched = read_matching(table, ids, ["customer_id"])
            pii_columns = (
                name
                for name, dtype in matched.dtypes
                if dtype == "string" and name not in LINEAGE_COLUMNS
            )
            replacements = {
                name: lit(_CLEANED_ERASURE_VALUES.get(name)).cast("string")
                for name in pii_columns
            }
            erased = scratch.stage(matched.withColumns(replacements))
            replace_rows(table, erased.select("customer_id"), erased)

        run_concurrently(
            lakehouse.bronze.spark,
            {name: partial(erase_pii, table) for name, table in tables.items()},
        )
