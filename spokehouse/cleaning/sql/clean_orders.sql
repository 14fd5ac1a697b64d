SELECT order_id, customer_id, order_status,
    try_cast(CASE
        WHEN starts_with(trim(order_date), '0000') THEN NULL
        WHEN regexp_full_match(trim(order_date), '\d{4}') THEN trim(order_date) || '-1-1'
        WHEN regexp_full_match(trim(order_date), '\d{4}-\d\d?') THEN trim(order_date) || '-1'
        ELSE regexp_extract(trim(order_date), '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1)
    END AS DATE) AS order_date,
    required_date, shipped_date, store_id, staff_id, ingested_at
FROM ${latest_orders}
