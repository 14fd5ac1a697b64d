SELECT DISTINCT * EXCLUDE (received_at)
FROM order_feed
WHERE changed_at IS NOT NULL
