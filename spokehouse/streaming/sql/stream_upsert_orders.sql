-- A message without a change time is an order's latest only if it has no other, so such rows can be dropped last.
SELECT *
FROM ${upsert_orders_table}
WHERE order_id IS NOT NULL AND version_ts IS NOT NULL
