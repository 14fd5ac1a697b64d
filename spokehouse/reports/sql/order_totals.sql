SELECT o.order_id, o.customer_id, o.order_date,
    count(l.order_id) AS line_count,
    count(DISTINCT l.product_id) AS product_count,
    sum(l.quantity)::BIGINT AS units,
    sum(l.gross_amount) AS gross_total,
    sum(l.net_amount) AS net_total
FROM ${clean_orders} o
LEFT JOIN ${priced_lines} l ON l.order_id = o.order_id
WHERE o.order_id IS NOT NULL
GROUP BY 1, 2, 3
