SELECT 'dim_products' AS table_name, count(*) AS row_count, sum(list_price) AS measure_total FROM ${dim_products}
UNION ALL SELECT 'dim_customers', count(*), NULL FROM ${dim_customers}
UNION ALL SELECT 'dim_stores', count(*), NULL FROM ${dim_stores}
UNION ALL SELECT 'dim_staffs', count(*), NULL FROM ${dim_staffs}
UNION ALL SELECT 'fact_inventory', count(*), sum(quantity)::DOUBLE FROM ${fact_inventory}
UNION ALL SELECT 'fact_sales', count(*), sum(net_amount) FROM ${fact_sales}
UNION ALL SELECT 'kpi_daily_revenue', count(*), sum(daily_revenue) FROM ${kpi_daily_revenue}
UNION ALL SELECT 'kpi_top_products', count(*), sum(total_sales) FROM ${kpi_top_products}
UNION ALL SELECT 'customer_ltv', count(*), sum(ltv) FROM ${customer_ltv}
