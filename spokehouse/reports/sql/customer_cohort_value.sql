WITH dated AS (
    SELECT customer_id, order_date, net_amount,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ${sales_lines}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1),
activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers, coalesce(sum(net_amount), 0) AS revenue
    FROM dated
    GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, active_customers, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM activity
JOIN sizes USING (cohort_month)
