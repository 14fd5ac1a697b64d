WITH changes AS (
    SELECT *
    FROM ${loaded_prices}
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY ingested_at)
)
SELECT product_id, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY product_id ORDER BY ingested_at) AS valid_to,
    price AS list_price
FROM changes
