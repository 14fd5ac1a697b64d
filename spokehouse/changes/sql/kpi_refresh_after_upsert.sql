WITH refreshed AS (
    SELECT o.order_date, sum(l.net_amount) AS daily_revenue
    FROM ${priced_lines} l
    JOIN ${merged_orders} o ON o.order_id = l.order_id
    GROUP BY 1
)
SELECT coalesce(b.order_date, a.order_date) AS order_date,
    b.daily_revenue AS revenue_before,
    a.daily_revenue AS revenue_after
FROM ${kpi_daily_revenue} b
FULL JOIN refreshed a ON a.order_date IS NOT DISTINCT FROM b.order_date
