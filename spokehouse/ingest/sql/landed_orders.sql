-- The typed records in the orders folder.
SELECT
    cell['order_id']::BIGINT AS order_id,
    cell['customer_id']::BIGINT AS customer_id,
    cell['order_status']::INTEGER AS order_status,
    cell['order_date'] AS order_date,
    cell['required_date']::DATE AS required_date,
    cell['shipped_date']::DATE AS shipped_date,
    cell['store_id']::BIGINT AS store_id,
    cell['staff_id']::BIGINT AS staff_id,
    file_name,
    landed_at AS ingested_at
FROM ${landed_records}
WHERE entity = 'orders'
