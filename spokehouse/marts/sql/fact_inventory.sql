SELECT store_id, product_id, quantity
FROM ${clean_stocks}
