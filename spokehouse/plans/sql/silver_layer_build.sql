WITH cells (table_name, column_name, cell) AS (
    SELECT 'brands', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_brands})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'categories', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_categories})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_customers})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_order_items})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_orders})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_products})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staffs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_staffs})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stocks', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_stocks})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_stores})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(*) AS row_count, count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY 1, 2
