SELECT order_date, sum(net_amount) AS daily_revenue
FROM ${sales_lines}
GROUP BY order_date
