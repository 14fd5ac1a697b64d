-- The latest message for each store and product.
SELECT *
FROM stock_feed
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id
    ORDER BY
        changed_at DESC NULLS LAST,
        received_at DESC NULLS LAST,
        stock_id DESC NULLS LAST,
        quantity DESC NULLS LAST
) = 1
