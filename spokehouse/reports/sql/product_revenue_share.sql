SELECT product_id,
    row_number() OVER ranking AS sales_rank,
    total_sales,
    total_sales / sum(total_sales) OVER () AS revenue_share,
    sum(total_sales) OVER ranking / sum(total_sales) OVER () AS cumulative_share
FROM (SELECT product_id, round(total_sales, 4) AS total_sales FROM ${kpi_top_products})
WHERE total_sales > 0
WINDOW ranking AS (ORDER BY total_sales DESC, product_id)
