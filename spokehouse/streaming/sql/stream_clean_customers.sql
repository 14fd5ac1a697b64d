SELECT *
FROM ${clean_customers}
WHERE customer_id IS NOT NULL
