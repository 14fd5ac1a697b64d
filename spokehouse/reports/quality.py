"""Data quality reports: duplicate keys, defaulted values, orphaned foreign keys and late-arriving messages."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from spokehouse.cleaning.clean import select_latest_columns, deduplicate_raw
from spokehouse.entities import ENTITIES, INGESTED_AT
from spokehouse.functions.dates import parse_date, seconds_between
from spokehouse.functions.money import sum_or_zero
from spokehouse.functions.text import email_domain
from spokehouse.operators import running
from spokehouse.operators.joins import union_all
from spokehouse.sizing import count_all, sized_for
from spokehouse.storage.scratch import stage

# Reads an entity's raw table by entity name, e.g. ``Dataset.raw`` or ``Namespace.read``.
TableReader = Callable[[str], DataFrame]

# Maps each entity to its foreign key columns and the entities they reference.
FOREIGN_KEYS = {
    "products": {"brand_id": "brands", "category_id": "categories"},
    "staffs": {"store_id": "stores", "manager_id": "staffs"},
    "orders": {"customer_id": "customers", "store_id": "stores", "staff_id": "staffs"},
    "order_items": {"order_id": "orders", "product_id": "products"},
    "stocks": {"store_id": "stores", "product_id": "products"},
}


def count_duplicate_keys(read_raw: TableReader) -> DataFrame:
    """Break down each entity's raw row count into distinct keys, exact duplicates and superseded versions.

    Also counts rows with a null key column, and keys whose latest load contains conflicting rows.
    """
    versions_df = union_all(
        _distinct_versions(read_raw(name), name) for name in ENTITIES
    )
    key_cols = [
        "entity",
        *(name for name in versions_df.columns if name.startswith("key_")),
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("rows", "null_key_rows", "versions")
    ]
    key_stats_df = (
        versions_df.groupBy(*key_cols, INGESTED_AT)
        .agg(*sum_exprs)
        .groupBy(*key_cols)
        .agg(*sum_exprs, max_by("versions", INGESTED_AT).alias("latest_versions"))
    )
    row_count = sum_or_zero("rows")
    distinct_row_count = sum_or_zero("versions")
    key_count = count("rows")
    report_df = _group_with_all_labels(key_stats_df, "entity", list(ENTITIES)).agg(
        row_count.alias("raw_count"),
        key_count.alias("key_count"),
        (row_count - distinct_row_count).alias("copy_count"),
        (distinct_row_count - key_count).alias("superseded_count"),
        sum_or_zero("null_key_rows").alias("null_key_count"),
        count_if(col("latest_versions") > 1).alias("tied_key_count"),
    )
    with sized_for(report_df.sparkSession, count_all(map(read_raw, ENTITIES))):
        return stage(report_df)


def _distinct_versions(raw_df: DataFrame, entity: str) -> DataFrame:
    """Return one narrow row per distinct raw row, aliasing key columns by position so entities can share a shuffle."""
    key_cols = ENTITIES[entity].keys_in(raw_df.columns)
    has_null_key = greatest(lit(False), *map(isnull, key_cols))
    return (
        raw_df.groupBy(*raw_df.columns)
        .agg(count("*").alias("rows"))
        .select(
            lit(entity).alias("entity"),
            *(
                col(key).alias(f"key_{position}")
                for position, key in enumerate(key_cols)
            ),
            INGESTED_AT,
            "rows",
            when(has_null_key, col("rows")).alias("null_key_rows"),
            lit(1).alias("versions"),
        )
    )


def count_cleaning_rule_hits(read_raw: TableReader) -> DataFrame:
    """Count the current rows for which each cleaning rule applied a default or could not derive a value."""
    name_incomplete = isnull("first_name") | isnull("last_name")
    domain_missing = isnotnull("email") & (
        coalesce(email_domain("email"), lit("")) == ""
    )
    checks: dict[str, dict[str, Column]] = {
        "products": {
            "product_price_defaulted": isnull("list_price") | isnan("list_price")
        },
        "orders": {
            "order_date_unreadable": isnotnull("order_date")
            & isnull(parse_date(col("order_date")))
        },
        "customers": {
            "customer_email_without_domain": domain_missing,
            "customer_name_incomplete": name_incomplete,
        },
        "staffs": {"staff_name_incomplete": name_incomplete},
    }

    def count_hits(entity: str) -> DataFrame:
        checked_count = count("*").alias("checked_count")
        results = (
            struct(
                lit(rule).alias("rule_name"),
                checked_count,
                count_if(condition).alias("hit_count"),
            )
            for rule, condition in checks[entity].items()
        )
        return (
            deduplicate_raw(read_raw(entity), ENTITIES[entity])
            .agg(array(*results).alias("rules"))
            .select(inline("rules"))
        )

    return union_all(map(count_hits, checks))


def count_orphaned_keys(read_raw: TableReader) -> DataFrame:
    """Count the null references, orphaned rows and distinct orphaned ids of each foreign key in the cleaned data.

    Rows are pre-aggregated by foreign key value before the join to the parent entity, so a hot key is joined only once.
    """
    relations = [
        (name, column) for name, columns in FOREIGN_KEYS.items() for column in columns
    ]
    referenced_entities = [FOREIGN_KEYS[name][column] for name, column in relations]
    parents = sorted(set(referenced_entities))

    def explode_foreign_keys(entity: str) -> DataFrame:
        """Return one row per cleaned row and foreign key, encoding the relation as an index to keep rows narrow."""
        columns = list(FOREIGN_KEYS[entity])
        ids_df = select_latest_columns(
            read_raw(entity), ENTITIES[entity], columns
        ).select(posexplode(array(*columns)))
        return ids_df.select(
            col("pos") + relations.index((entity, columns[0])), "col"
        ).toDF("number", "id")

    refs_df = (
        union_all(map(explode_foreign_keys, FOREIGN_KEYS))
        .groupBy("number", "id")
        .agg(count("*").alias("rows"))
    )
    refs_df = refs_df.withColumn(
        "parent",
        get(lit([parents.index(name) for name in referenced_entities]), "number"),
    )
    parent_keys_df = union_all(
        read_raw(name)
        .select(lit(index), *ENTITIES[name].keys, lit(True))
        .toDF("parent", "id", "known")
        for index, name in enumerate(parents)
    ).distinct()
    row_count = col("rows")
    is_orphan = isnotnull("id") & isnull("known")
    counts_df = _group_with_all_labels(
        refs_df.join(parent_keys_df, ["id", "parent"], "left"),
        "number",
        list(range(len(relations))),
    ).agg(
        get(lit([".".join(relation) for relation in relations]), "number").alias(
            "relation"
        ),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(isnull("id"), row_count)).alias("null_count"),
        sum_or_zero(when(is_orphan, row_count)).alias("orphan_count"),
        count_if(is_orphan).alias("orphan_key_count"),
    )
    return counts_df.drop("number")


def _group_with_all_labels(df: DataFrame, column: str, labels: list) -> GroupedData:
    """Group by ``column``, adding a null-padded placeholder row per label so empty tables still appear in the output."""
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(labels)).alias(column)
    )
    return union_all([df, placeholders_df]).groupBy(column)


def count_late_arrivals(
    feeds: Mapping[str, DataFrame], watermark: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count rows per feed and arrival date whose change time lags the latest seen so far by more than ``watermark``.

    Rows with the same arrival time are ordered by change time, so they cannot mark each other as late. The running
    maximum over all preceding rows therefore gives the same result as one over strictly earlier arrivals.
    """
    time_cols = ["received_at", "changed_at"]
    arrivals_df = union_all(
        df.select(lit(name).alias("feed_name"), *time_cols)
        for name, df in feeds.items()
    )
    arrivals_df = arrivals_df.groupBy("feed_name", *time_cols).agg(
        count("*").alias("rows")
    )
    row_count = col("rows")
    changed_at = col("changed_at")
    received_at = col("received_at")
    return (
        running.sort_into_blocks(arrivals_df, time_cols, group_by=["feed_name"])
        .with_preceding(newest_seen=running.running_max("changed_at"))
        .rows.groupBy("feed_name", received_at.cast("date").alias("received_date"))
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(when(changed_at.isNull(), row_count)).alias("untimed_count"),
            sum_or_zero(
                when(col("newest_seen") - changed_at > watermark, row_count)
            ).alias("late_count"),
            floor(F.max(seconds_between(changed_at, received_at)))
            .cast("bigint")
            .alias("max_delay_seconds"),
        )
    )
