SELECT store_id, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS order_count,
    count(shipped_date) AS shipped_count,
    count(*) FILTER (shipped_date > required_date) AS late_count,
    avg(shipped_date - order_date) FILTER (shipped_date >= order_date) AS mean_days_to_ship
FROM ${clean_orders}
WHERE order_id IS NOT NULL
GROUP BY 1, 2
