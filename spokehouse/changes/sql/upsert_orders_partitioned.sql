SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS row_count,
    count(*) FILTER (outcome = 'inserted') AS inserted_count,
    count(*) FILTER (outcome = 'updated') AS updated_count,
    count(*) FILTER (
        outcome = 'updated' AND date_trunc('month', order_date) IS DISTINCT FROM date_trunc('month', date_before)
    ) AS moved_in_count
FROM ${merged_orders}
WHERE order_id IS NOT NULL
GROUP BY 1
