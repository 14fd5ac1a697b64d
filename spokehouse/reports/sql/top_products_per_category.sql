WITH totals AS (
    SELECT product_id, year(order_date)::INTEGER AS order_year, sum(net_amount) AS total_sales
    FROM ${sales_lines}
    WHERE order_date IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT category_id, order_year,
    (row_number() OVER (
        PARTITION BY category_id, order_year ORDER BY round(total_sales, 4) DESC, product_id
    ))::INTEGER AS sales_rank,
    product_id, product_name, total_sales
FROM totals
JOIN ${clean_products} p USING (product_id)
QUALIFY sales_rank <= 5
