WITH erased AS (
    SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(ingested_at) < '2023-01-01'
    EXCEPT
    SELECT customer_id FROM ${clean_orders} WHERE order_date >= DATE '2023-01-01'
),
bronze AS (
    SELECT * FROM raw_customers ANTI JOIN erased USING (customer_id)
    UNION ALL BY NAME
    SELECT customer_id, ingested_at FROM raw_customers SEMI JOIN erased USING (customer_id)
),
stored(table_name, customer_id, texts, total_revenue) AS (
    WITH raw_customers AS (FROM bronze)
    SELECT 'bronze_customers', customer_id, [first_name, last_name, email, phone, city, state, zip_code], NULL
    FROM raw_customers
    UNION ALL
    SELECT 'silver_customers', customer_id, [full_name, email, email_domain, phone, city, state, zip_code], NULL
    FROM ${clean_customers}
    UNION ALL
    SELECT 'dim_customers', customer_id, [full_name, email_domain, phone, city, state, zip_code], NULL
    FROM ${dim_customers}
    UNION ALL
    SELECT 'customer_ltv', customer_id, [full_name, email, email_domain, phone, city, state, zip_code], total_revenue
    FROM ${customer_ltv}
)
SELECT table_name, customer_id,
    count(*) AS row_count,
    sum(len([cell FOR cell IN texts IF cell != '']))::BIGINT AS filled_count,
    max(total_revenue) AS total_revenue
FROM stored
GROUP BY 1, 2
