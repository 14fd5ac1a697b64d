SELECT * REPLACE (CASE WHEN list_price IS NULL OR isnan(list_price) THEN 0 ELSE list_price END AS list_price)
FROM ${latest_products}
