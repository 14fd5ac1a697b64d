-- The latest count of each store and product.
SELECT *
FROM raw_stocks
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        quantity DESC NULLS LAST
) = 1
