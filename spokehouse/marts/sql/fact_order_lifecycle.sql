SELECT order_id,
    min(seen_at) AS first_seen_at,
    max(seen_at) AS last_seen_at,
    min(seen_at) FILTER (order_status = 1) AS pending_at,
    min(seen_at) FILTER (order_status = 2) AS processing_at,
    min(seen_at) FILTER (order_status = 3) AS rejected_at,
    min(seen_at) FILTER (order_status = 4) AS completed_at,
    (completed_at::DATE - first_seen_at::DATE)::INTEGER AS days_to_complete
FROM (
    SELECT order_id, order_status, ingested_at AS seen_at FROM raw_orders
    UNION ALL SELECT order_id, order_status, changed_at FROM order_feed
)
WHERE order_id IS NOT NULL AND seen_at IS NOT NULL
GROUP BY 1
