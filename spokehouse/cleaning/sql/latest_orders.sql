-- The latest raw row of each order.
SELECT *
FROM raw_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        customer_id DESC NULLS LAST,
        order_status DESC NULLS LAST,
        order_date DESC NULLS LAST,
        required_date DESC NULLS LAST,
        shipped_date DESC NULLS LAST,
        store_id DESC NULLS LAST,
        staff_id DESC NULLS LAST
) = 1
