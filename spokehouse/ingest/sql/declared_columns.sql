-- The declared schema of each entity: the columns of its raw table, without the load time.
SELECT entity, column_no::INTEGER AS column_no, column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type
FROM (
    SELECT 'brands', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_brands)
    UNION ALL
    SELECT 'categories', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_categories)
    UNION ALL
    SELECT 'customers', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL
    SELECT 'order_items', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_order_items)
    UNION ALL
    SELECT 'orders', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL
    SELECT 'products', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_products)
    UNION ALL
    SELECT 'staffs', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_staffs)
    UNION ALL
    SELECT 'stocks', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_stocks)
    UNION ALL
    SELECT 'stores', row_number() OVER (), column_name, column_type FROM (DESCRIBE raw_stores)
) described (entity, column_no, column_name, column_type)
WHERE column_name <> 'ingested_at'
