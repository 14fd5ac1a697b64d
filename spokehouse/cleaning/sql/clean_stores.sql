-- The latest row of each store.
SELECT *
FROM raw_stores
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        store_name DESC NULLS LAST,
        phone DESC NULLS LAST,
        email DESC NULLS LAST,
        street DESC NULLS LAST,
        city DESC NULLS LAST,
        state DESC NULLS LAST,
        zip_code DESC NULLS LAST
) = 1
