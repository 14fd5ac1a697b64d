SELECT store_id, product_id, quantity, changed_at AS last_updated
FROM ${latest_stock_messages}
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND changed_at IS NOT NULL
