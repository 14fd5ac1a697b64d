SELECT * EXCLUDE (file_name, ingested_at)
FROM ${landed_orders}
