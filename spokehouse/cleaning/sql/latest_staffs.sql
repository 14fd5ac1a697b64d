-- The latest raw row of each member of staff.
SELECT *
FROM raw_staffs
QUALIFY row_number() OVER (
    PARTITION BY staff_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        first_name DESC NULLS LAST,
        last_name DESC NULLS LAST,
        email DESC NULLS LAST,
        phone DESC NULLS LAST,
        active DESC NULLS LAST,
        store_id DESC NULLS LAST,
        manager_id DESC NULLS LAST
) = 1
