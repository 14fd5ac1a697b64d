"""Test that physical plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spokehouse.marts import kpis
from spokehouse.marts import queries as marts
from spokehouse.marts.raw_sales import RawSales
from spokehouse.operators.joins import lookup, filter_known_ids
from spokehouse.operators.latest import latest_by_key
from spokehouse.reports import sales
from spokehouse.reports.queries import approx_customer_purchase_counts
from spokehouse.sources.dataset import Dataset
from spokehouse.storage.footprint import read_matching


@pytest.fixture
def data(spark, edge_dir) -> Dataset:
    return Dataset(spark, edge_dir)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_optimization_applies_between_aggregations(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id AS amount"
    )
    versions = spark.range(2000).selectExpr("id % 1000 AS key", "id AS version")
    joined = lookup(
        skewed_df, latest_by_key(versions, ["key"], ["version"]), "key", how
    )
    assert "skew=true" in get_final_plan(joined.groupBy("key").agg(F.sum("amount")))


def test_deduplication_applies_partial_group_limit_before_single_shuffle(data):
    plan = get_final_plan(data.current("order_items"))
    assert plan.count("Exchange ") == 1
    assert re.search("Exchange .*\n.*WindowGroupLimit.*Partial", plan)


def test_product_lookup_reads_only_ids_and_respects_broadcast_limit(
    data, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    broadcast_plan = get_final_plan(data.sales().lines())
    assert "ReadSchema: struct<product_id:bigint>" in broadcast_plan
    assert broadcast_plan.count("BroadcastExchange") == 1

    monkeypatch.setattr(
        "spokehouse.operators.joins.MAX_BROADCAST_IDS", data.raw("products").count() - 1
    )
    assert "Broadcast" not in get_final_plan(data.sales().lines())


def test_filter_known_ids_avoids_shuffle_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    monkeypatch.setattr("spokehouse.operators.joins.MAX_BROADCAST_IDS", 1000)
    lines = spark.range(60_000).selectExpr(
        "nullif(id, 7) AS product_id", "id AS quantity"
    )
    matched_lines = filter_known_ids(
        lines, spark.range(3, 90_000).toDF("product_id"), "product_id"
    )
    assert "Exchange hashpartitioning" not in get_final_plan(matched_lines)
    assert matched_lines.count() == 60_000 - 4


def test_order_line_cleaning_aggregation_and_join_share_one_shuffle(data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", get_final_plan(data.sales().per_order())
    )
    assert (
        shuffle_keys.count("order_id") == 2
    ), "one for the lines and one for the orders"


def test_unused_columns_are_pruned(data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(data.sales().per_order("customer_id"))
    assert (
        "ReadSchema: struct<order_id:bigint,customer_id:bigint,ingested_at:timestamp_ntz>"
        in plan
    )


def test_skewed_order_lines_are_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    lines = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS order_id",
        "id AS order_item_id",
        "id % 100 AS product_id",
        "1 AS quantity",
        "1D AS list_price",
        "0D AS discount",
        "timestamp_ntz'2025-01-01' AS ingested_at",
    )
    orders = spark.range(60_000).selectExpr(
        "id AS order_id", "timestamp_ntz'2025-01-01' AS ingested_at"
    )
    sales_lines = RawSales(lines, orders, spark.range(100).toDF("product_id")).lines()
    partition_sizes = [
        row["count"]
        for row in sales_lines.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 7_000


def test_rankings_apply_top_n_limit_per_partition(data):
    products = data.current("products")
    assert "TakeOrderedAndProject" in get_final_plan(
        kpis.get_top_products(data.sales().per_product(), products)
    )
    category_plan = get_final_plan(
        sales.top_products_by_category(data.sales().lines(), products)
    )
    assert re.search(r"WindowGroupLimit \[category_id.*Partial", category_plan)


def test_read_matching_prunes_partitions(spark, house):
    house.silver.replace("orders", spark.range(0, 2**23, 2**19).toDF("order_id"))
    matching = read_matching(
        house.silver.table("orders"),
        spark.range(2**21, 2**21 + 1).toDF("order_id"),
        ["order_id"],
    )
    assert re.search(
        r"PartitionFilters: \[.*order_id_range_20_1024#\d+ = 2",
        get_final_plan(matching),
    )
    assert matching.count() == 1


def test_star_extract_shuffles_order_lines_at_most_twice(data, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(marts, "_gold_table", lambda _, df: df)
    plan_nodes = get_final_plan(
        marts.sales_star_extract(data.spark, data.folder)
    ).splitlines()
    scan_index = next(
        i
        for i, node in enumerate(plan_nodes)
        if re.search("FileScan.*order_item_id", node)
    )
    ancestors, depth = [], len(plan_nodes[scan_index])
    for node in reversed(plan_nodes[: scan_index + 1]):
        if (indent := re.search(r"[\w*]", node).start()) < depth:
            ancestors, depth = [*ancestors, node], indent
    assert 1 <= sum("Exchange hashpartitioning" in node for node in ancestors) <= 2


def test_approx_purchase_counts_skips_per_order_aggregation(data):
    assert "Aggregate(keys=[order_id" not in get_final_plan(
        approx_customer_purchase_counts(data.spark, data.folder)
    )
