-- In each run, the records landed so far take the place of the raw tables.
WITH all_orders AS ${landed_orders},
all_order_items AS ${landed_order_items},
all_products AS ${landed_products}
SELECT 1 AS run_no, * FROM (
    WITH raw_orders AS (SELECT * FROM all_orders WHERE ingested_at < TIMESTAMP '2023-07-01'),
    raw_order_items AS (SELECT * FROM all_order_items WHERE ingested_at < TIMESTAMP '2023-07-01'),
    raw_products AS (SELECT * FROM all_products WHERE ingested_at < TIMESTAMP '2023-07-01')
    SELECT * FROM ${kpi_daily_revenue}
)
UNION ALL
SELECT 2 AS run_no, * FROM (
    WITH raw_orders AS (SELECT * FROM all_orders WHERE ingested_at < TIMESTAMP '2024-07-01'),
    raw_order_items AS (SELECT * FROM all_order_items WHERE ingested_at < TIMESTAMP '2024-07-01'),
    raw_products AS (SELECT * FROM all_products WHERE ingested_at < TIMESTAMP '2024-07-01')
    SELECT * FROM ${kpi_daily_revenue}
)
UNION ALL
SELECT 3 AS run_no, * FROM (
    WITH raw_orders AS (SELECT * FROM all_orders),
    raw_order_items AS (SELECT * FROM all_order_items),
    raw_products AS (SELECT * FROM all_products)
    SELECT * FROM ${kpi_daily_revenue}
)
