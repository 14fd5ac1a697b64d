WITH totals AS (
    SELECT CASE grouping(category_id, brand_id) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
        category_id, brand_id,
        count(DISTINCT order_id) AS order_count,
        sum(quantity)::BIGINT AS units,
        sum(gross_amount) AS gross_revenue,
        sum(net_amount) AS net_revenue
    FROM ${sales_lines} l
    JOIN ${clean_products} p USING (product_id)
    GROUP BY ROLLUP (category_id, brand_id)
)
SELECT grain, t.category_id, t.brand_id, category_name, brand_name, order_count, units, gross_revenue, net_revenue
FROM totals t
LEFT JOIN ${clean_categories} c ON c.category_id = t.category_id
LEFT JOIN ${clean_brands} b ON b.brand_id = t.brand_id
