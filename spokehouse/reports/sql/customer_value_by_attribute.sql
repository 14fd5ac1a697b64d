WITH people AS (
    SELECT c.*, v.total_revenue, v.purchase_count
    FROM ${clean_customers} c
    LEFT JOIN ${customer_value} v ON v.customer_id = c.customer_id
    WHERE c.customer_id IS NOT NULL
),
described AS (
    SELECT unnest(['state', 'city', 'email_domain']) AS attribute_name, unnest([state, city, email_domain]) AS written,
        total_revenue, purchase_count
    FROM people
)
SELECT attribute_name, nullif(lower(trim(written, ' ')), '') AS attribute_value,
    count(*) AS customer_count,
    count(purchase_count) AS buyer_count,
    coalesce(sum(total_revenue), 0) AS revenue,
    revenue / nullif(buyer_count, 0) AS revenue_per_buyer
FROM described
GROUP BY 1, 2
