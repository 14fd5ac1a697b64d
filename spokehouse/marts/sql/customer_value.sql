-- The measures of each buyer.
SELECT customer_id,
    sum(net_amount) AS total_revenue,
    count(DISTINCT order_id) AS purchase_count,
    max(order_date) AS last_purchase_date,
    total_revenue / purchase_count AS avg_order_value,
    avg_order_value * purchase_count AS ltv
FROM ${sales_lines}
GROUP BY customer_id
