-- The latest raw row of each product.
SELECT *
FROM raw_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        product_name DESC NULLS LAST,
        brand_id DESC NULLS LAST,
        category_id DESC NULLS LAST,
        model_year DESC NULLS LAST,
        list_price DESC NULLS LAST
) = 1
