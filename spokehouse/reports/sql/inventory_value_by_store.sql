SELECT store_id, category_id,
    count(*) AS product_count,
    count(*) FILTER (quantity <= 0) AS out_of_stock_count,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units,
    coalesce(sum(quantity * list_price) FILTER (quantity > 0), 0) AS stock_value
FROM ${fact_inventory} s
JOIN ${clean_products} p USING (product_id)
GROUP BY 1, 2
