SELECT order_id, product_id, store_id, customer_id, staff_id, quantity, gross_amount, discount, net_amount,
    order_date, required_date, shipped_date, status
FROM ${sales_lines}
