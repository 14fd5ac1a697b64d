-- The latest row of each order line.
SELECT *
FROM raw_order_items
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id, order_item_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        quantity DESC NULLS LAST,
        list_price DESC NULLS LAST,
        discount DESC NULLS LAST
) = 1
