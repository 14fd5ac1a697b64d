-- The landed records take the place of the raw tables.
WITH raw_orders AS ${landed_orders},
raw_order_items AS ${landed_order_items},
raw_products AS ${landed_products},
sold AS ${sales_lines}
SELECT 'daily_revenue' AS kpi, order_date::VARCHAR AS kpi_key, sum(net_amount) AS amount FROM sold GROUP BY 2
UNION ALL
SELECT 'total_sales', product_id::VARCHAR, sum(net_amount) FROM sold GROUP BY 2
UNION ALL
SELECT 'ltv', customer_id::VARCHAR, sum(net_amount) FROM sold GROUP BY 2
