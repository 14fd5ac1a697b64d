SELECT s.store_id, s.product_id,
    CASE
        WHEN t.store_id IS NULL THEN 'insert'
        WHEN s.changed_at IS NULL THEN 'no_version'
        WHEN s.changed_at >= t.ingested_at THEN 'update'
        ELSE 'stale'
    END AS outcome,
    t.quantity AS old_quantity,
    CASE WHEN outcome IN ('insert', 'update') THEN s.quantity ELSE t.quantity END AS new_quantity
FROM ${latest_stock_messages} s
LEFT JOIN ${clean_stocks} t ON t.store_id = s.store_id AND t.product_id = s.product_id
