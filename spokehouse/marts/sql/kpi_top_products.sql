SELECT product_id, sum(net_amount) AS total_sales
FROM ${sales_lines}
GROUP BY product_id
ORDER BY total_sales DESC NULLS LAST
