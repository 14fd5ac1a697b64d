SELECT date_trunc('hour', changed_at) AS hour_start, order_status, count(*) AS message_count
FROM (SELECT DISTINCT message_id, changed_at, order_status FROM order_feed WHERE changed_at IS NOT NULL)
GROUP BY 1, 2
