WITH versions (entity, business_key, ingested_at, copies) AS (
    SELECT 'brands', [brand_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_brands GROUP BY ALL)
    UNION ALL
    SELECT 'categories', [category_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_categories GROUP BY ALL)
    UNION ALL
    SELECT 'customers', [customer_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_customers GROUP BY ALL)
    UNION ALL
    SELECT 'order_items', [order_id, product_id, order_item_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_order_items GROUP BY ALL)
    UNION ALL
    SELECT 'orders', [order_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
    UNION ALL
    SELECT 'products', [product_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_products GROUP BY ALL)
    UNION ALL
    SELECT 'staffs', [staff_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_staffs GROUP BY ALL)
    UNION ALL
    SELECT 'stocks', [store_id, product_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_stocks GROUP BY ALL)
    UNION ALL
    SELECT 'stores', [store_id], ingested_at, copies
    FROM (SELECT *, count(*) AS copies FROM raw_stores GROUP BY ALL)
),
per_key AS (
    SELECT entity, business_key, sum(copies) AS raw_rows, count(*) AS distinct_rows, count(*) FILTER (place = 1) AS newest
    FROM (SELECT *, rank() OVER (PARTITION BY entity, business_key ORDER BY ingested_at DESC) AS place FROM versions)
    GROUP BY 1, 2
)
SELECT entity,
    coalesce(sum(raw_rows), 0)::BIGINT AS raw_count,
    count(raw_rows) AS key_count,
    coalesce(sum(raw_rows - distinct_rows), 0)::BIGINT AS copy_count,
    coalesce(sum(distinct_rows - 1), 0)::BIGINT AS superseded_count,
    coalesce(sum(raw_rows) FILTER (list_count(business_key) < len(business_key)), 0)::BIGINT AS null_key_count,
    count(*) FILTER (newest > 1) AS tied_key_count
FROM (SELECT DISTINCT entity FROM ${declared_columns})
LEFT JOIN per_key USING (entity)
GROUP BY 1
