"""Retail entity definitions: schemas, business keys, cleaning rules and bronze table partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from spokehouse.cleaning.rules import (
    Rule,
    add_email_domain,
    combine_names,
    fill_defaults,
    read_order_date,
)
from spokehouse.storage.partitioning import (
    Partitioning,
    by_key_range,
    by_month_of_text,
    by_value,
)

INGESTED_AT = "ingested_at"
PROCESSED_AT = "process_timestamp"


@dataclass(frozen=True)
class Entity:
    """Ingestion and cleaning configuration for one record type.

    Attributes:
        name: The name of its landing directory and of its bronze and silver tables.
        columns: The declared schema of its files: column names and SQL types, in file order.
        keys: The business key columns. Only those present in a source are used.
        rules: The cleaning rules, applied in order.
        rewritten: The raw columns that the rules overwrite or drop.
        layout: How its bronze table is partitioned.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    rewritten: tuple[str, ...] = ()
    layout: Partitioning | None = None

    def keys_in(self, columns: list[str]) -> list[str]:
        """Return the business key columns present in ``columns``."""
        return [key for key in self.keys if key in columns]


def _parse_columns(schema_ddl: str) -> dict[str, str]:
    return dict(column.split() for column in schema_ddl.split(","))


BRANDS = Entity(
    "brands", _parse_columns("brand_id bigint, brand_name string"), keys=("brand_id",)
)

CATEGORIES = Entity(
    "categories",
    _parse_columns("category_id bigint, category_name string"),
    keys=("category_id",),
)

CUSTOMERS = Entity(
    "customers",
    _parse_columns(
        "customer_id bigint, first_name string, last_name string, email string, phone string, city string,"
        "state string, zip_code string"
    ),
    keys=("customer_id",),
    rules=(add_email_domain, combine_names),
    rewritten=("first_name", "last_name"),
    layout=by_key_range("customer_id"),
)

ORDER_ITEMS = Entity(
    "order_items",
    _parse_columns(
        "order_id bigint, order_item_id bigint, product_id bigint, quantity int, list_price double, discount double"
    ),
    keys=("order_id", "product_id", "order_item_id"),
    layout=by_key_range("order_id"),
)

ORDERS = Entity(
    "orders",
    _parse_columns(
        "order_id bigint, customer_id bigint, order_status int, order_date string, required_date date,"
        "shipped_date date, store_id bigint, staff_id bigint"
    ),
    keys=("order_id",),
    rules=(read_order_date,),
    rewritten=("order_date",),
    layout=by_month_of_text("order_date", "order_month"),
)

PRODUCTS = Entity(
    "products",
    _parse_columns(
        "product_id bigint, product_name string, brand_id bigint, category_id bigint, model_year int, list_price double"
    ),
    keys=("product_id",),
    rules=(fill_defaults(list_price=0.0),),
    rewritten=("list_price",),
    layout=by_value("category_id"),
)

STAFFS = Entity(
    "staffs",
    _parse_columns(
        "staff_id bigint, first_name string, last_name string, email string, phone string, active int,"
        "store_id bigint, manager_id bigint"
    ),
    keys=("staff_id",),
    rules=(combine_names,),
    rewritten=("first_name", "last_name"),
)

STOCKS = Entity(
    "stocks",
    _parse_columns("store_id bigint, product_id bigint, quantity int"),
    keys=("store_id", "product_id", "stock_id"),
    layout=by_value("store_id"),
)

STORES = Entity(
    "stores",
    _parse_columns(
        "store_id bigint, store_name string, phone string, email string, street string, city string, state string,"
        "zip_code string"
    ),
    keys=("store_id",),
)

ENTITIES = {
    entity.name: entity
    for entity in (
        BRANDS,
        CATEGORIES,
        CUSTOMERS,
        ORDER_ITEMS,
        ORDERS,
        PRODUCTS,
        STAFFS,
        STOCKS,
        STORES,
    )
}
