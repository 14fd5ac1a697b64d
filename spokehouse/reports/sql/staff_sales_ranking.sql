WITH sellers AS (
    SELECT store_id, staff_id, count(DISTINCT order_id) AS order_count, coalesce(sum(net_amount), 0) AS revenue
    FROM ${sales_lines}
    WHERE store_id IS NOT NULL AND staff_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT s.store_id, s.staff_id, t.full_name, order_count, revenue,
    (rank() OVER (PARTITION BY s.store_id ORDER BY round(revenue, 4) DESC))::INTEGER AS store_rank
FROM sellers s
LEFT JOIN ${dim_staffs} t ON t.staff_id = s.staff_id
