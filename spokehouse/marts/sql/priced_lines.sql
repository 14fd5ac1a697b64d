-- The current order lines of known products, with their amounts.
SELECT order_id, product_id, order_item_id, quantity, list_price, discount,
    list_price * quantity AS gross_amount,
    list_price * quantity * (1 - discount) AS net_amount
FROM ${clean_order_items}
WHERE product_id IN (SELECT product_id FROM raw_products)
