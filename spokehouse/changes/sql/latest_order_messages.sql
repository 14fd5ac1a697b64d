-- The latest message for each order.
SELECT *
FROM order_feed
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY
        changed_at DESC NULLS LAST,
        received_at DESC NULLS LAST,
        message_id DESC NULLS LAST,
        customer_id DESC NULLS LAST,
        order_status DESC NULLS LAST,
        created_at DESC NULLS LAST,
        required_date DESC NULLS LAST,
        shipped_date DESC NULLS LAST,
        store_id DESC NULLS LAST
) = 1
