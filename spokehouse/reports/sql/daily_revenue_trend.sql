WITH sold AS ${kpi_daily_revenue},
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM sold
),
series AS (
    SELECT order_date, coalesce(daily_revenue, 0) AS daily_revenue FROM calendar LEFT JOIN sold USING (order_date)
)
SELECT order_date, daily_revenue,
    avg(daily_revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS mean_7_days,
    sum(daily_revenue) OVER (ORDER BY order_date) AS running_revenue
FROM series
