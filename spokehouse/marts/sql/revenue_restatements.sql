-- For the reported state, the rows loaded before the closing take the place of the raw tables.
WITH all_orders AS (SELECT * FROM raw_orders),
all_order_items AS (SELECT * FROM raw_order_items),
all_products AS (SELECT * FROM raw_products),
states AS (
    SELECT true AS reported, * FROM (
        WITH raw_orders AS (SELECT * FROM all_orders WHERE ingested_at < TIMESTAMP '2024-07-01'),
        raw_order_items AS (SELECT * FROM all_order_items WHERE ingested_at < TIMESTAMP '2024-07-01'),
        raw_products AS (SELECT * FROM all_products WHERE ingested_at < TIMESTAMP '2024-07-01')
        SELECT * FROM ${sales_lines}
    )
    UNION ALL
    SELECT false AS reported, * FROM ${sales_lines}
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(DISTINCT order_id) FILTER (reported) AS reported_orders,
    count(DISTINCT order_id) FILTER (NOT reported) AS current_orders,
    coalesce(sum(net_amount) FILTER (reported), 0) AS reported_revenue,
    coalesce(sum(net_amount) FILTER (NOT reported), 0) AS current_revenue,
    round(current_revenue - reported_revenue, 4) AS restatement
FROM states
WHERE order_date < DATE '2024-07-01'
GROUP BY 1
