WITH sold AS (SELECT order_id, customer_id, order_date, sum(net_amount) AS amount FROM ${sales_lines} GROUP BY ALL),
as_sold AS (
    SELECT c.state, amount
    FROM sold s
    LEFT JOIN raw_customers c ON c.customer_id = s.customer_id AND c.ingested_at <= s.order_date::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
            phone DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST
    ) = 1
),
credited AS (
    SELECT state, amount, false AS today FROM as_sold
    UNION ALL SELECT state, amount, true FROM sold LEFT JOIN ${clean_customers} USING (customer_id)
)
SELECT state,
    count(*) FILTER (NOT today) AS orders_as_sold,
    coalesce(sum(amount) FILTER (NOT today), 0) AS revenue_as_sold,
    count(*) FILTER (today) AS orders_today,
    coalesce(sum(amount) FILTER (today), 0) AS revenue_today
FROM credited
GROUP BY 1
