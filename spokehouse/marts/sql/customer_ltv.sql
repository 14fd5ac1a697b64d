SELECT v.*, c.* EXCLUDE (customer_id)
FROM ${customer_value} v
LEFT JOIN ${clean_customers} c ON c.customer_id = v.customer_id
