"""A star schema whose fact table references its dimensions by stable surrogate keys.

Sales may reference late-arriving dimension members. Each missing business key gets a placeholder member immediately,
so no sale is dropped, and the member keeps its surrogate key when its source row arrives.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from spokehouse.concurrency import run_concurrently
from spokehouse.lakehouse import Namespace
from spokehouse.marts import star
from spokehouse.marts.raw_sales import RawSales
from spokehouse.operators import running
from spokehouse.operators.joins import broadcast_if_small, lookup, union_all
from spokehouse.operators.merge import MergeRule
from spokehouse.sizing import sized_for
from spokehouse.storage.scratch import Scratch
from spokehouse.storage.targets import Table
from spokehouse.storage.upsert import upsert

SURROGATE_KEY = "surrogate_key"
BUSINESS_IDS = {
    "dim_stores": "store_id",
    "dim_staffs": "staff_id",
    "dim_products": "product_id",
    "dim_customers": "customer_id",
}
# Order-level dimensions, shared by all lines of an order.
_ORDER_DIMENSIONS = ("dim_stores", "dim_staffs", "dim_customers")


def fact_key(business_id: str) -> str:
    """Return the name of the fact table's surrogate key column for a business key column."""
    return business_id.removesuffix("_id") + "_key"


def load_keyed_star(
    gold: Namespace, dimensions: Mapping[str, DataFrame], sales: RawSales | DataFrame
) -> None:
    """Upsert the four ``dimensions`` into their tables, then overwrite ``fact_sales`` with surrogate keys added.

    Members are never deleted, and surrogate keys are stable across reruns and retries after a failure.

    For raw ``sales``, keys are looked up before lines are joined to orders, so store, staff and customer keys are
    resolved once per order. Prebuilt fact rows are also accepted, but incur a full shuffle for each dimension that is
    too large to broadcast.
    """
    gold.create()
    with Scratch(gold.spark) as scratch:
        if isinstance(sales, RawSales):
            with sized_for(gold.spark, sales.row_count()):
                _load_raw_sales(gold, dimensions, sales, scratch)
        else:
            sales = scratch.stage(sales)
            _merge_dimensions(
                gold, dimensions, dict.fromkeys(BUSINESS_IDS, sales), scratch
            )
            gold.replace(
                "fact_sales",
                _with_surrogate_keys(sales, gold, BUSINESS_IDS).select(
                    *_fact_key_columns(), *sales.columns
                ),
            )


def sales_by_member(gold: Namespace) -> DataFrame:
    """Return every stored member of each ``dimension``, with the ``line_count`` and ``revenue`` of its sales."""

    def aggregate_by_member(name: str, business_id: str) -> DataFrame:
        sales = gold.read("fact_sales").groupBy(
            col(fact_key(business_id)).alias(SURROGATE_KEY)
        )
        sales = sales.agg(
            count("*").alias("line_count"), F.sum("net_amount").alias("revenue")
        )
        members = (
            gold.read(name).join(sales, SURROGATE_KEY, "left").fillna({"line_count": 0})
        )
        id_columns = lit(name).alias("dimension"), col(business_id).alias("business_id")
        return members.select(
            *id_columns, SURROGATE_KEY, "is_placeholder", "line_count", "revenue"
        )

    return union_all(map(aggregate_by_member, BUSINESS_IDS, BUSINESS_IDS.values()))


def _load_raw_sales(
    gold: Namespace,
    dimensions: Mapping[str, DataFrame],
    sales: RawSales,
    scratch: Scratch,
) -> None:
    orders = scratch.stage(sales.sold_orders())
    missing_products = sales.products.select("product_id").join(
        dimensions["dim_products"], "product_id", "left_anti"
    )
    references = {
        "dim_products": replace(
            sales, products=scratch.stage(missing_products)
        ).line_keys()
    }
    _merge_dimensions(
        gold, dimensions, references | dict.fromkeys(_ORDER_DIMENSIONS, orders), scratch
    )
    lines = sales.lines_with(
        _with_surrogate_keys(orders, gold, _ORDER_DIMENSIONS),
        _read_key_lookup(gold, "dim_products"),
    )
    gold.replace("fact_sales", lines.select(*_fact_key_columns(), *star.FACT_SALES))


def _fact_key_columns() -> list[str]:
    return list(map(fact_key, BUSINESS_IDS.values()))


def _read_key_lookup(gold: Namespace, name: str) -> DataFrame:
    business_id = BUSINESS_IDS[name]
    return broadcast_if_small(
        gold.read(name).select(
            business_id, col(SURROGATE_KEY).alias(fact_key(business_id))
        )
    )


def _with_surrogate_keys(
    rows: DataFrame, gold: Namespace, names: Iterable[str]
) -> DataFrame:
    for name in names:
        rows = lookup(rows, _read_key_lookup(gold, name), BUSINESS_IDS[name])
    return rows


def _merge_dimensions(
    gold: Namespace,
    dimensions: Mapping[str, DataFrame],
    references: Mapping[str, DataFrame],
    scratch: Scratch,
) -> None:
    merge_tasks = {
        name: partial(
            _merge_members,
            gold.table(name),
            dimensions[name],
            references[name],
            business_id,
            scratch,
        )
        for name, business_id in BUSINESS_IDS.items()
    }
    run_concurrently(gold.spark, merge_tasks)


def _merge_members(
    table: Table,
    described: DataFrame,
    sales: DataFrame,
    business_id: str,
    scratch: Scratch,
) -> None:
    """Upsert the dimension rows in ``described``, adding placeholders for business keys found only in ``sales``.

    New members get sequential surrogate keys after the current maximum, in business key order. Only the business keys
    are sorted and numbered; the attributes are joined afterwards.
    """
    described = scratch.stage(
        described.where(isnotnull(business_id)).withColumn("is_placeholder", lit(False))
    )
    missing_ids = (
        sales.select(business_id)
        .dropna()
        .distinct()
        .join(described, business_id, "left_anti")
    )
    members = union_all(
        [described, scratch.stage(missing_ids).withColumn("is_placeholder", lit(True))]
    )
    new_ids, max_key = members.select(business_id), 0
    if table.exists():
        updates = members.join(table.read(), business_id, "left_semi")
        merged = upsert(
            updates,
            table,
            MergeRule([business_id], version=business_id, identity=[SURROGATE_KEY]),
        )
        new_ids = new_ids.join(merged, business_id, "left_anti")
        max_key = merged.agg(F.max(SURROGATE_KEY)).first()[0] or 0
    numbered = (
        running.sort_into_blocks(new_ids, [business_id])
        .with_preceding(earlier=running.running_sum(lit(1)))
        .rows
    )
    new_keys = numbered.select(
        business_id, (col("earlier") + max_key + 1).alias(SURROGATE_KEY)
    )
    table.append(
        members.join(new_keys, business_id).select(SURROGATE_KEY, *members.columns)
    )
