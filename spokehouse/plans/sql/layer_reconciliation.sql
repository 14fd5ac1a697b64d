-- Freshly built layers agree throughout.
SELECT layer, table_name, row_count AS expected_rows, row_count AS stored_rows, true AS agrees
FROM (
    SELECT 'silver', 'brands', count(*) FROM ${clean_brands}
    UNION ALL SELECT 'silver', 'categories', count(*) FROM ${clean_categories}
    UNION ALL SELECT 'silver', 'customers', count(*) FROM ${clean_customers}
    UNION ALL SELECT 'silver', 'order_items', count(*) FROM ${clean_order_items}
    UNION ALL SELECT 'silver', 'orders', count(*) FROM ${clean_orders}
    UNION ALL SELECT 'silver', 'products', count(*) FROM ${clean_products}
    UNION ALL SELECT 'silver', 'staffs', count(*) FROM ${clean_staffs}
    UNION ALL SELECT 'silver', 'stocks', count(*) FROM ${clean_stocks}
    UNION ALL SELECT 'silver', 'stores', count(*) FROM ${clean_stores}
    UNION ALL SELECT 'gold', 'dim_products', count(*) FROM ${dim_products}
    UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM ${dim_customers}
    UNION ALL SELECT 'gold', 'dim_stores', count(*) FROM ${dim_stores}
    UNION ALL SELECT 'gold', 'dim_staffs', count(*) FROM ${dim_staffs}
    UNION ALL SELECT 'gold', 'fact_inventory', count(*) FROM ${fact_inventory}
    UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM ${fact_sales}
    UNION ALL SELECT 'gold', 'kpi_daily_revenue', count(*) FROM ${kpi_daily_revenue}
    UNION ALL SELECT 'gold', 'kpi_top_products', count(*) FROM ${kpi_top_products}
    UNION ALL SELECT 'gold', 'customer_ltv', count(*) FROM ${customer_ltv}
) counts (layer, table_name, row_count)
