SELECT customer_id, email, phone, city, state, zip_code, ingested_at,
    string_split(email, '@')[2] AS email_domain,
    concat_ws(' ', first_name, last_name) AS full_name
FROM ${latest_customers}
