"""Streaming jobs that incrementally update silver and gold tables from raw records.

A correction may arrive years after the original record, so no watermark could bound these jobs' state. Instead, the
gold jobs upsert their input into current-state tables and use those to recompute only the orders, days or customers
affected by a micro-batch. Replaying a batch is therefore idempotent, and the result matches a full refresh regardless
of batch order or boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from spokehouse.changes.refresh import collect_order_dates, refresh_daily_revenue
from spokehouse.changes.rollups import Rollup
from spokehouse.cleaning.clean import apply_rules, clean_incremental_batch
from spokehouse.concurrency import run_concurrently, run_steps_concurrently
from spokehouse.entities import ENTITIES, INGESTED_AT, ORDER_ITEMS, ORDERS, Entity
from spokehouse.lakehouse import Lakehouse
from spokehouse.marts import kpis, star
from spokehouse.operators.joins import (
    make_known_id_filter,
    lookup,
    exclude_groups,
    union_all,
)
from spokehouse.operators.latest import (
    get_required_dedup_columns,
    latest_by_key,
    get_precedence_columns,
)
from spokehouse.operators.merge import (
    MergeRule,
    get_effective_changes,
    get_latest_changes,
    get_replacement_rows,
    get_superseded_rows,
)
from spokehouse.operators.skew import hot_keys
from spokehouse.sizing import count_all, sized_for
from spokehouse.storage.footprint import ScanScope
from spokehouse.storage.gathering import PartitionBucketer, colocated_joins
from spokehouse.storage.partitioning import by_key_range, by_month
from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Table, Target
from spokehouse.storage.upsert import apply_changes, upsert
from spokehouse.streaming.runner import StreamRun

# The streaming fact table is maintained at order line grain, so it also needs order_item_id.
STREAMING_FACT_COLUMNS = (*star.FACT_SALES[:2], "order_item_id", *star.FACT_SALES[2:])


def maintain_silver(
    raw_stream: DataFrame,
    entity: Entity,
    lakehouse: Lakehouse,
    run: StreamRun,
    before_merge: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Clean each micro-batch, pass it to the optional ``before_merge`` hook, and upsert it into the silver table."""
    table = lakehouse.silver.create().table(entity.name)

    def process_batch(batch_df: DataFrame) -> None:
        cleaned_df, rule = clean_incremental_batch(batch_df, entity)
        if before_merge:
            before_merge(cleaned_df)
        upsert(cleaned_df, table, rule)

    return run.each_batch(raw_stream, process_batch)


def maintain_sales_fact(
    raw_orders: DataFrame,
    raw_order_items: DataFrame,
    products: DataFrame,
    lakehouse: Lakehouse,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain ``fact_sales`` from independent streams of raw orders and order lines; products are static.

    The current-state order and line tables share the fact table's order ID range partitioning, so a batch reads and
    rewrites only the affected partitions. A line that arrives before its order stays in the current-state table and
    is added to the fact table when the order arrives. Both streams run as one query, so the fact table has a single
    writer and checkpoint.

    A large batch shuffles each table's rows once, by storage partition, and reuses that shuffle to deduplicate or join.
    """
    streams = {"order_items": raw_order_items, "orders": raw_orders}
    fact = lakehouse.gold.create().table("fact_sales")
    if fact.partitioning and fact.partitioning.sources != ["order_id"]:
        raise ValueError(
            f"{fact.name} must be partitioned by order_id, which lines and orders have in common"
        )
    state_tables = {
        name: lakehouse.silver.create().table(f"current_{name}", fact.partitioning)
        for name in streams
    }
    filter_known_products = make_known_id_filter(products, "product_id")

    def union_with_existing(
        name: str, batch_df: DataFrame, scope: ScanScope
    ) -> DataFrame:
        table = state_tables[name]
        df = batch_df.where(isnotnull(name)).select(f"{name}.*")
        df = (
            filter_known_products(df).select(*df.columns)
            if name == "order_items"
            else df
        )
        return df.unionByName(scope.covered(table)) if table.exists() else df

    def deduplicate(name: str, extra_keys: list[str], df: DataFrame) -> DataFrame:
        return latest_by_key(df, [*ENTITIES[name].keys, *extra_keys], [INGESTED_AT])

    def build_sales_fact(
        extra_keys: list[str], lines: DataFrame, headers: DataFrame
    ) -> DataFrame:
        return star.with_amounts(lines.join(headers, ["order_id", *extra_keys])).select(
            *STREAMING_FACT_COLUMNS
        )

    def process_batch(batch_df: DataFrame) -> None:
        order_ids = batch_df.select(
            coalesce(*(f"{name}.order_id" for name in streams)).alias("order_id")
        )
        scope = ScanScope.measure(order_ids, fact)
        bucketer, row_count = None, scope.count
        if not scope.is_small:
            existing_ids = [
                scope.covered(table).select("order_id")
                for table in state_tables.values()
                if table.exists()
            ]
            row_count += count_all(existing_ids)
            if scope.partitions:
                hot_orders = hot_keys(union_all([order_ids, *existing_ids]), "order_id")
                bucketer = PartitionBucketer(
                    replace(fact.partitioning, gathered=True),
                    len(scope.partitions),
                    hot_orders,
                )

        def transform_and_write(
            table: Table, transform: Callable[..., DataFrame], *dfs: DataFrame
        ) -> None:
            if bucketer:
                scope.overwrite(
                    replace(table, partitioning=bucketer.layout),
                    bucketer.apply(transform, *dfs),
                )
            else:
                scope.overwrite(table, transform([], *dfs))

        def merge_state(name: str) -> None:
            transform_and_write(
                state_tables[name],
                partial(deduplicate, name),
                union_with_existing(name, batch_df, scope),
            )

        # The micro-batch has its own SparkSession, which must be configured separately.
        with sized_for(batch_df.sparkSession, row_count):
            run_concurrently(
                fact.spark, {name: partial(merge_state, name) for name in streams}
            )
        with sized_for(fact.spark, row_count), colocated_joins(fact.spark):
            headers = star.select_order_headers(
                apply_rules(scope.covered(state_tables["orders"]), ORDERS)
            )
            transform_and_write(
                fact,
                build_sales_fact,
                scope.covered(state_tables["order_items"]),
                headers,
            )

    return run.each_batch(
        union_all(df.select(struct("*").alias(name)) for name, df in streams.items()),
        process_batch,
    )


def maintain_daily_revenue(
    raw_order_items: DataFrame,
    orders: Target,
    products: DataFrame,
    lakehouse: Lakehouse,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain ``kpi_daily_revenue`` from a stream of raw order lines; cleaned orders and products are static.

    Each batch looks up order dates in only the relevant partitions of ``orders``. Current lines are stored with their
    order date and partitioned by month, so recomputing a day reads a single partition.
    """
    lines_table = lakehouse.silver.create().table(
        "current_dated_lines", by_month("order_date", "order_month")
    )
    revenue_table = lakehouse.gold.create().table("kpi_daily_revenue")
    filter_known_products = make_known_id_filter(products, "product_id")
    # All versions of a line share the same order_date, so adding it to the merge key enables partition pruning.
    rule = _latest_load_merge_rule(
        raw_order_items.columns, [*ORDER_ITEMS.keys, "order_date"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        dates = (
            ScanScope.measure(batch_df.select("order_id"), orders)
            .covered(orders)
            .select("order_id", "order_date")
        )
        with Scratch(lines_table.spark) as scratch:
            incoming_df = scratch.stage(
                lookup(filter_known_products(batch_df), dates, "order_id", "inner")
            )
            days, _ = run_steps_concurrently(
                lines_table.spark,
                lambda: collect_order_dates(incoming_df),
                lambda: upsert(incoming_df, lines_table, rule),
            )
        months = {day and day.replace(day=1) for day in days}
        refresh_daily_revenue(
            revenue_table, star.with_amounts(lines_table.read(months)), days
        )

    return run.each_batch(raw_order_items, process_batch)


def maintain_customer_value(
    raw_orders: DataFrame, order_amounts: Target, lakehouse: Lakehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain the ``customer_ltv`` measures from a stream of raw orders; each order's ``net_amount`` is static.

    A correction can reassign an order, so both the previous and the new customer are recomputed. Customers with no
    remaining orders are deleted. The current-state orders table is written last, so a batch that fails partway
    detects the same changes on retry.
    """
    partitioning = (
        order_amounts.partitioning
        if order_amounts.is_placed_by(ORDERS.keys)
        else by_key_range("order_id")
    )
    orders_table = lakehouse.silver.create().table("current_buyer_orders", partitioning)
    ltv_rollup = Rollup(
        lakehouse.gold.create(),
        "customer_ltv",
        "customer_id",
        partitioning,
        kpis.customer_totals,
    )
    required_columns = get_required_dedup_columns(
        raw_orders.columns, ORDERS.keys, [INGESTED_AT], ("customer_id", "order_date")
    )
    rule = _latest_load_merge_rule(required_columns, ORDERS.keys)

    def process_batch(batch_df: DataFrame) -> None:
        scope = ScanScope.measure(batch_df.select("order_id"), order_amounts)
        amounts = scope.covered(order_amounts).select("order_id", "net_amount")
        incoming_df = get_latest_changes(batch_df, rule).join(amounts, "order_id")
        existing_df = (
            orders_table.read(scope.partitions)
            if orders_table.exists()
            else incoming_df.limit(0)
        )
        with Scratch(orders_table.spark) as scratch:
            changes = scratch.stage(
                get_effective_changes(
                    existing_df, incoming_df, rule, keep=["customer_id"]
                )
            )
            before_df = get_superseded_rows(changes)
            after_df = get_replacement_rows(changes)
            sales = apply_rules(
                exclude_groups(existing_df, before_df).unionByName(after_df), ORDERS
            )
            ltv_rollup.refresh(union_all([before_df, after_df]), sales)
            apply_changes(changes, orders_table)

    return run.each_batch(raw_orders.select(*required_columns), process_batch)


def _latest_load_merge_rule(columns: Sequence[str], keys: Sequence[str]) -> MergeRule:
    version, *tie_breakers = get_precedence_columns(columns, keys, [INGESTED_AT])
    return MergeRule(keys, version, tie_breakers, null_keys_match=True)
