SELECT entity,
    count(DISTINCT file_name) AS file_count,
    count(*) FILTER (NOT is_header) AS record_count,
    bool_or(file_name = entity || '.csv') AS has_schema_file,
    CASE entity
        WHEN 'orders' THEN 'order_date'
        WHEN 'customers' THEN 'customer_id'
        WHEN 'stocks' THEN 'store_id'
        WHEN 'products' THEN 'category_id'
        WHEN 'order_items' THEN 'order_id'
    END AS layout_column
FROM ${landed_lines}
GROUP BY 1
