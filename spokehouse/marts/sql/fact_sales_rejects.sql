SELECT *
FROM (
    SELECT order_id, product_id, order_item_id,
        CASE
            WHEN order_id IS NULL THEN 'null_order'
            WHEN NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = l.order_id) THEN 'unknown_order'
            WHEN product_id IS NULL THEN 'null_product'
            WHEN NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
        END AS reason,
        list_price * quantity * (1 - discount) AS net_amount
    FROM ${clean_order_items} l
)
WHERE reason IS NOT NULL
