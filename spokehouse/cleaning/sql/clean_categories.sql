-- The latest row of each category.
SELECT *
FROM raw_categories
QUALIFY row_number() OVER (
    PARTITION BY category_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        category_name DESC NULLS LAST
) = 1
