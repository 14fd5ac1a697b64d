"""Sales computed directly from raw rows, for jobs that run without silver tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from spokehouse.cleaning.clean import select_latest_columns, clean_latest_records
from spokehouse.entities import ORDER_ITEMS, ORDERS
from spokehouse.marts import kpis, star
from spokehouse.operators.joins import lookup
from spokehouse.operators.skew import apply_by_parent_key, hot_keys
from spokehouse.sizing import count_all

# Takes order lines and order headers. Must process each order independently.
OrderTransform = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class RawSales:
    """Sales derived from all ingested versions of order lines, orders and products.

    Order lines, by far the largest table, are cleaned and joined to their orders in one shuffle. Pass
    ``order_columns`` to a method to read only those order columns; by default, all header columns are included.
    """

    order_items: DataFrame
    orders: DataFrame
    products: DataFrame

    def lines(self, *order_columns: str) -> DataFrame:
        """Return the current lines that have a matching order and product, with amounts and order columns."""
        return self.summarise(_join_order_headers, *order_columns)

    def lines_of_any_product(self, *order_columns: str) -> DataFrame:
        """Return :meth:`lines` without validating product IDs, for callers that join to products anyway."""
        return self._cleaned(self.order_items, _join_order_headers, order_columns)

    def described_lines(
        self, enrich_headers: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return :meth:`lines_of_any_product` with the columns that ``enrich_headers`` adds to the order headers."""
        headers = enrich_headers(
            star.select_order_headers(clean_latest_records(self.orders, ORDERS))
        )
        return self._with_current_lines(self.order_items, headers, _join_order_headers)

    def sold_orders(self) -> DataFrame:
        """Return the headers of orders that have sales lines. Only the ID columns of the lines are read."""
        ids = star.filter_known_products(
            self.order_items.select("order_id", "product_id"), self.products
        )
        headers = star.select_order_headers(clean_latest_records(self.orders, ORDERS))
        return headers.join(ids.select("order_id").distinct(), "order_id", "left_semi")

    def lines_with(self, headers: DataFrame, product_lookup: DataFrame) -> DataFrame:
        """Return :meth:`lines` joined to the given ``headers`` and ``product_lookup``. Both need one row per ID."""
        lines = lookup(
            star.filter_known_products(self.order_items, self.products),
            product_lookup,
            "product_id",
        )
        return self._with_current_lines(lines, headers, _join_order_headers)

    def row_count(self) -> int:
        """Count the ingested order lines and orders, including all versions."""
        return count_all([self.order_items, self.orders])

    def line_keys(self) -> DataFrame:
        """Return the key columns of :meth:`lines`. All versions of a line share them, so no other column is read."""
        keys = star.filter_known_products(
            self.order_items.select(*ORDER_ITEMS.keys), self.products
        )
        order_ids = self.orders.select("order_id").distinct()
        return self._by_order(
            keys,
            order_ids,
            lambda lines, orders: _join_order_headers(lines.distinct(), orders),
        )

    def per_order(self, *order_columns: str) -> DataFrame:
        """Return one row per order that has sales lines, with its ``net_amount`` and ``line_count``."""
        return self.summarise(
            lambda lines, orders: _join_order_headers(
                star.order_amounts(lines), orders
            ),
            *order_columns,
        )

    def per_product(self) -> DataFrame:
        """Return ``total_sales`` per product. Product IDs are validated after aggregation to avoid a per-line check."""
        totals = kpis.product_sales(self.lines_of_any_product("order_id"))
        return totals.join(
            self.products.select("product_id").distinct(), "product_id", "left_semi"
        )

    def summarise(self, transform: OrderTransform, *order_columns: str) -> DataFrame:
        """Apply ``transform`` to the current, priced lines of known products and to the order headers."""
        return self._cleaned(
            star.filter_known_products(self.order_items, self.products),
            transform,
            order_columns,
        )

    def rejected_lines(self) -> DataFrame:
        """Return the current lines excluded from sales. Reasons depend on keys alone, so only rejects are cleaned."""
        rejects = star.with_reject_reasons(self.order_items, self.orders, self.products)
        return star.reject_fact(clean_latest_records(rejects, ORDER_ITEMS))

    def _cleaned(
        self,
        order_items: DataFrame,
        transform: OrderTransform,
        order_columns: tuple[str, ...],
    ) -> DataFrame:
        if order_columns:
            orders = select_latest_columns(self.orders, ORDERS, order_columns)
        else:
            orders = clean_latest_records(self.orders, ORDERS)
        return self._with_current_lines(
            order_items, star.select_order_headers(orders), transform
        )

    def _with_current_lines(
        self, order_items: DataFrame, headers: DataFrame, transform: OrderTransform
    ) -> DataFrame:
        def clean_and_transform(
            lines: DataFrame, order_headers: DataFrame
        ) -> DataFrame:
            return transform(
                star.with_amounts(clean_latest_records(lines, ORDER_ITEMS)),
                order_headers,
            )

        return self._by_order(order_items, headers, clean_and_transform)

    def _by_order(
        self, lines: DataFrame, headers: DataFrame, transform: OrderTransform
    ) -> DataFrame:
        has_order_id = isnotnull("order_id")
        hot_order_ids = hot_keys(self.order_items.where(has_order_id), "order_id")
        return apply_by_parent_key(
            lines.where(has_order_id), headers, "order_id", hot_order_ids, transform
        )


def _join_order_headers(rows: DataFrame, headers: DataFrame) -> DataFrame:
    return rows.join(headers, "order_id")
