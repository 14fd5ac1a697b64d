"""Test exact queries against their reference SQL in DuckDB."""

import pytest

from spokehouse.catalogue import QUERIES
from spokehouse.sql_specs import sql_spec
from tests.comparison import assert_matches_sql

# Approximations and ML models are tested against error bounds instead, and surrogate keys against their invariants.
APPROXIMATE_QUERIES = {
    "approx_customer_purchase_counts",
    "approx_distinct_buyers",
    "approx_frequent_products",
    "approx_order_value_quantiles",
    "customer_segments",
    "ingest_sampled_schema_inference",
    "ltv_probabilistic_model",
    "ltv_revenue_prediction",
    "repeat_purchase_probability",
    "star_surrogate_keys",
    "store_revenue_forecast",
}
AMOUNT_RANKING_QUERIES = [
    "customer_rfm_scores",
    "daily_revenue_trend",
    "product_revenue_share",
    "sales_price_audit",
    "staff_sales_ranking",
    "top_ten_products",
]
EMPTY_INPUT_QUERIES = [
    "bronze_layer_load",
    "category_brand_rollup",
    "files_to_kpis_full_run",
    "ingest_orders_partitioned",
    "ingest_quarantine",
    "stream_fact_sales",
    "upsert_stocks_folder",
]


@pytest.mark.parametrize("name", AMOUNT_RANKING_QUERIES)
def test_nan_propagates_through_sums_and_ranks_highest(spark, name, nan_dir):
    assert_matches_sql(QUERIES[name](spark, nan_dir), sql_spec(name), nan_dir)


@pytest.mark.parametrize(
    "name",
    ["fact_sales", "order_totals", "products_bought_together", "store_monthly_revenue"],
)
def test_hot_key_isolation_preserves_results(spark, edge_dir, monkeypatch, name):
    monkeypatch.setattr(
        "spokehouse.marts.raw_sales.hot_keys",
        lambda df, key: [None, -7, *range(0, 60, 2)],
    )
    assert_matches_sql(QUERIES[name](spark, edge_dir), sql_spec(name), edge_dir)


def test_top_products_are_sorted_by_sales_descending(spark, sample_dir):
    totals = [
        row.total_sales
        for row in QUERIES["kpi_top_products"](spark, sample_dir).collect()
    ]
    assert totals == sorted(totals, key=lambda total: (total is None, -(total or 0)))


def test_approx_distinct_buyers_returns_total_row_for_empty_input(spark, empty_dir):
    assert QUERIES["approx_distinct_buyers"](spark, empty_dir).collect() == [
        ("total", None, None, 0, 0)
    ]
