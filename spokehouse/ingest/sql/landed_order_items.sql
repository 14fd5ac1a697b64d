-- The typed records in the order_items folder.
SELECT
    cell['order_id']::BIGINT AS order_id,
    cell['order_item_id']::BIGINT AS order_item_id,
    cell['product_id']::BIGINT AS product_id,
    cell['quantity']::INTEGER AS quantity,
    cell['list_price']::DOUBLE AS list_price,
    cell['discount']::DOUBLE AS discount,
    file_name,
    landed_at AS ingested_at
FROM ${landed_records}
WHERE entity = 'order_items'
