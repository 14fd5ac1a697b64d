"""Incrementally refresh gold tables for changed orders.

Affected groups are recomputed from their rows rather than adjusted by deltas. This makes a refresh idempotent, avoids
accumulating rounding errors, and clears a NaN total once the underlying amount is corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.cleaning.clean import clean_latest_records
from spokehouse.concurrency import run_steps_concurrently
from spokehouse.entities import ORDER_ITEMS
from spokehouse.functions.literals import null_safe_isin
from spokehouse.marts import kpis, star
from spokehouse.operators.joins import exclude_groups
from spokehouse.storage.footprint import read_matching
from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Table
from spokehouse.storage.upsert import replace_rows


def collect_order_dates(sales: DataFrame) -> set:
    """Collect the distinct order dates, including null. The result is bounded by the date range, not the row count."""
    return {row.order_date for row in sales.select("order_date").distinct().collect()}


def refresh_daily_revenue(daily_revenue: Table, sales: DataFrame, dates: set) -> None:
    """Recompute ``dates`` in the unpartitioned revenue table from ``sales``, removing dates with no remaining sales."""
    is_affected = null_safe_isin("order_date", dates)
    recomputed = kpis.daily_revenue(sales.where(is_affected))
    if not daily_revenue.exists():
        daily_revenue.create(recomputed)
    elif dates:
        daily_revenue.rewrite(
            daily_revenue.read().where(~is_affected).unionByName(recomputed)
        )


def refresh_sales(
    changed_orders: DataFrame,
    orders: Table,
    order_items: Table,
    products: DataFrame,
    fact: Table,
    daily_revenue: Table,
) -> None:
    """Update the sales fact and daily revenue for the ``order_id`` values in ``changed_orders``.

    ``orders`` must already be cleaned; ``order_items`` may be raw, since the changed orders' lines are cleaned here.
    An order's previous dates exist only in its old fact rows, so the fact table is written last to keep them available
    for a retry after a partial failure.
    """
    with Scratch(fact.spark) as scratch:
        changed_ids = scratch.stage(changed_orders.select("order_id").distinct())

        def read_affected_rows(table: Table) -> DataFrame:
            return read_matching(table, changed_ids, ["order_id"])

        def stage_new_sales() -> DataFrame:
            lines = clean_latest_records(read_affected_rows(order_items), ORDER_ITEMS)
            return scratch.stage(
                star.sales_fact(
                    star.build_sales_lines(lines, read_affected_rows(orders), products)
                )
            )

        new_sales, old_dates = run_steps_concurrently(
            fact.spark,
            stage_new_sales,
            lambda: collect_order_dates(read_affected_rows(fact)),
        )
        refresh_daily_revenue(
            daily_revenue,
            exclude_groups(fact.read(), changed_ids).unionByName(new_sales),
            old_dates | collect_order_dates(new_sales),
        )
        replace_rows(fact, changed_ids, new_sales)
