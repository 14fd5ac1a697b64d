SELECT *,
    try_cast(CASE
        WHEN starts_with(trim(created_at), '0000') THEN NULL
        WHEN regexp_full_match(trim(created_at), '\d{4}') THEN trim(created_at) || '-1-1'
        WHEN regexp_full_match(trim(created_at), '\d{4}-\d\d?') THEN trim(created_at) || '-1'
        ELSE regexp_extract(trim(created_at), '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1)
    END AS DATE) AS order_date
FROM ${latest_order_messages}
