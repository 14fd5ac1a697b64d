"""Test that approximate queries stay within their error bounds of the exact results."""

import math

import numpy as np
import pytest

from spokehouse.reports import queries
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.parametrize(
    "data_dir", ["large_dir", "nan_dir"], indirect=True
)


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def fraction_within_tolerance(
    estimates: dict, exact: dict, rel_tol: float, abs_tol: int
) -> float:
    assert estimates.keys() == exact.keys()
    return np.mean(
        [
            abs(estimates[key] - value) <= max(rel_tol * value, abs_tol)
            for key, value in exact.items()
        ]
    )


def test_purchase_counts(spark, data_dir):
    result = queries.approx_customer_purchase_counts(spark, data_dir).collect()
    exact = query_exact_rows("SELECT * FROM ${customer_value}", data_dir)
    assert_same_rows([row[:2] for row in result], [row[:2] for row in exact])
    estimates, counts = ({row[0]: row[2] for row in rows} for rows in (result, exact))
    assert fraction_within_tolerance(estimates, counts, 0.10, 1) >= 0.95
    assert fraction_within_tolerance(estimates, counts, 0.25, 5) == 1


def test_distinct_buyers(spark, data_dir):
    result = queries.approx_distinct_buyers(spark, data_dir).collect()
    exact = query_exact_rows(
        """
        SELECT ['store_month', 'store', 'month', 'total'][grouping(store_id, order_month) + 1] AS grain,
            store_id, order_month, count(*) AS lines, count(DISTINCT customer_id) AS buyers
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ${sales_lines})
        WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY CUBE (store_id, order_month)
        """,
        data_dir,
    )
    estimates, counts = ({row[:4]: row[4] for row in rows} for rows in (result, exact))
    assert fraction_within_tolerance(estimates, counts, 0.05, 2) >= 0.95
    assert fraction_within_tolerance(estimates, counts, 0.15, 5) == 1


def test_order_value_quantiles(spark, data_dir):
    result = queries.approx_order_value_quantiles(spark, data_dir).collect()
    sql = """
        SELECT store_id, list(amount ORDER BY amount) AS amounts
        FROM (SELECT store_id, order_id, sum(net_amount) AS amount FROM ${sales_lines} GROUP BY 1, 2)
        WHERE amount IS NOT NULL
        GROUP BY 1
    """
    store_amounts = dict(query_exact_rows(sql, data_dir))
    assert {row.store_id: row.order_count for row in result} == {
        store: len(amounts) for store, amounts in store_amounts.items()
    }
    for store, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert np.isclose(
                store_amounts[store][max(min_rank - 1, 0) : max_rank],
                estimate,
                0,
                1e-4,
                equal_nan=True,
            ).any()


def test_frequent_products(spark, data_dir):
    estimates = dict(queries.approx_frequent_products(spark, data_dir).collect())
    counts = dict(
        query_exact_rows(
            "SELECT product_id, count(*) AS lines FROM ${sales_lines} GROUP BY 1",
            data_dir,
        )
    )
    max_error = 0.001 * sum(counts.values())
    assert {
        product for product, count in counts.items() if count >= 2 * max_error
    } <= estimates.keys()
    assert all(
        counts[product] >= max_error >= abs(counts[product] - estimate)
        for product, estimate in estimates.items()
    )
