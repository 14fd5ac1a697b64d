SELECT customer_id, full_name, city, state, zip_code, phone, email_domain
FROM ${clean_customers}
