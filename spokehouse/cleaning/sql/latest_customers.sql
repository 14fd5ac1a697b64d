-- The latest raw row of each customer.
SELECT *
FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        first_name DESC NULLS LAST,
        last_name DESC NULLS LAST,
        email DESC NULLS LAST,
        phone DESC NULLS LAST,
        city DESC NULLS LAST,
        state DESC NULLS LAST,
        zip_code DESC NULLS LAST
) = 1
