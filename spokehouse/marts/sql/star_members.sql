-- The members of each dimension: the loaded ids, and placeholders for the others that sales name.
WITH sold AS (
    SELECT unnest(['dim_customers', 'dim_products', 'dim_staffs', 'dim_stores']) AS dimension,
        unnest([customer_id, product_id, staff_id, store_id]) AS business_id,
        net_amount
    FROM ${sales_lines}
),
totals AS (SELECT dimension, business_id, count(*) AS line_count, sum(net_amount) AS revenue FROM sold GROUP BY 1, 2),
loaded(dimension, business_id) AS (
    SELECT 'dim_customers', customer_id FROM raw_customers
    UNION SELECT 'dim_products', product_id FROM raw_products
    UNION SELECT 'dim_staffs', staff_id FROM raw_staffs
    UNION SELECT 'dim_stores', store_id FROM raw_stores
)
SELECT dimension, business_id, loaded.dimension IS NULL AS is_placeholder, coalesce(line_count, 0) AS line_count, revenue
FROM loaded
FULL JOIN totals USING (dimension, business_id)
WHERE business_id IS NOT NULL
