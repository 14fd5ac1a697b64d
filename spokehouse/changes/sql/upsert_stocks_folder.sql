WITH stored AS ${clean_stocks},
feed AS ${latest_stock_messages}
SELECT store_id, product_id, quantity, ingested_at AS version_ts
FROM stored t
WHERE NOT EXISTS (
    SELECT 1 FROM feed s WHERE s.store_id = t.store_id AND s.product_id = t.product_id AND s.changed_at >= t.ingested_at
)
UNION ALL
SELECT s.store_id, s.product_id, s.quantity, s.changed_at
FROM feed s
LEFT JOIN stored t ON t.store_id = s.store_id AND t.product_id = s.product_id
WHERE t.store_id IS NULL OR s.changed_at >= t.ingested_at
