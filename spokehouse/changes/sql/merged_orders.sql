-- The orders after the feed is merged in, each with what happened to it and the date it had before.
WITH stored AS ${clean_orders},
feed AS ${clean_orders_created_at}
SELECT order_id, customer_id, order_status, order_date, required_date, shipped_date, store_id, staff_id,
    ingested_at AS version_ts, 'kept' AS outcome, order_date AS date_before
FROM stored t
WHERE NOT EXISTS (SELECT 1 FROM feed s WHERE s.order_id = t.order_id AND s.changed_at >= t.ingested_at)
UNION ALL
SELECT s.order_id, s.customer_id, s.order_status, s.order_date, s.required_date, s.shipped_date, s.store_id, t.staff_id,
    s.changed_at, CASE WHEN t.order_id IS NULL THEN 'inserted' ELSE 'updated' END, t.order_date
FROM feed s
LEFT JOIN stored t ON t.order_id = s.order_id
WHERE t.order_id IS NULL OR s.changed_at >= t.ingested_at
