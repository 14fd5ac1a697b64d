SELECT (row_number() OVER (ORDER BY round(total_sales, 4) DESC, product_id))::INTEGER AS sales_rank,
    product_id, product_name, total_sales
FROM ${kpi_top_products} t
JOIN ${clean_products} p USING (product_id)
WHERE total_sales IS NOT NULL
QUALIFY sales_rank <= 10
