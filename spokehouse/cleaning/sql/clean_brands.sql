-- The latest row of each brand.
SELECT *
FROM raw_brands
QUALIFY row_number() OVER (
    PARTITION BY brand_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        brand_name DESC NULLS LAST
) = 1
