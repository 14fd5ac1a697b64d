WITH loads AS (
    SELECT customer_id, ingested_at, concat_ws(' ', first_name, last_name) AS full_name, city, state, zip_code, phone,
        string_split(email, '@')[2] AS email_domain
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingested_at
        ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
            city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *
    FROM loads
    QUALIFY [full_name, city, state, zip_code, phone, email_domain] IS DISTINCT FROM
        lag([full_name, city, state, zip_code, phone, email_domain]) OVER (
            PARTITION BY customer_id ORDER BY ingested_at
        )
)
SELECT customer_id, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to,
    full_name, city, state, zip_code, phone, email_domain
FROM changes
