WITH monthly AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS order_month,
        count(DISTINCT order_id) AS order_count, sum(net_amount) AS revenue
    FROM ${sales_lines}
    GROUP BY 1, 2
)
SELECT m.store_id, m.order_month, s.store_name, m.order_count, m.revenue, earlier.revenue AS revenue_year_before
FROM monthly m
LEFT JOIN ${clean_stores} s ON s.store_id = m.store_id
LEFT JOIN monthly earlier
    ON earlier.store_id IS NOT DISTINCT FROM m.store_id AND earlier.order_month = m.order_month - INTERVAL 12 MONTH
