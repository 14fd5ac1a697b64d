SELECT l.order_id, l.product_id, l.order_item_id, l.order_date, l.status, l.quantity, l.net_amount,
    p.product_name, p.brand_name, p.category_name,
    c.full_name AS customer_name, c.state AS customer_state, c.email_domain,
    s.store_name, t.full_name AS staff_name
FROM ${sales_lines} l
LEFT JOIN ${dim_products} p ON p.product_id = l.product_id
LEFT JOIN ${dim_customers} c ON c.customer_id = l.customer_id
LEFT JOIN ${dim_stores} s ON s.store_id = l.store_id
LEFT JOIN ${dim_staffs} t ON t.staff_id = l.staff_id
