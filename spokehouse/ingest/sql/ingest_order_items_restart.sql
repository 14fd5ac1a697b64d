SELECT * EXCLUDE (ingested_at)
FROM ${landed_order_items}
