-- The price of each product at each of its loads.
SELECT product_id, ingested_at, CASE WHEN list_price IS NULL OR isnan(list_price) THEN 0 ELSE list_price END AS price
FROM raw_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, ingested_at
    ORDER BY product_name DESC NULLS LAST, brand_id DESC NULLS LAST, category_id DESC NULLS LAST,
        model_year DESC NULLS LAST, list_price DESC NULLS LAST
) = 1
