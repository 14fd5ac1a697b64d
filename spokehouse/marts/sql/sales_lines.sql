-- The priced lines of known orders, with their order's columns.
SELECT l.*, o.store_id, o.customer_id, o.staff_id, o.order_date, o.required_date, o.shipped_date,
    o.order_status AS status
FROM ${priced_lines} l
JOIN ${clean_orders} o ON o.order_id = l.order_id
