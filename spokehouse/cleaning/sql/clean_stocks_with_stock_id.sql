-- The last delivery of each stock count.
SELECT *
FROM stock_feed
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id, stock_id
    ORDER BY
        changed_at DESC NULLS LAST,
        received_at DESC NULLS LAST,
        quantity DESC NULLS LAST
) = 1
