SELECT customer_id, last_purchase_date, purchase_count, total_revenue,
    CASE WHEN last_purchase_date IS NOT NULL THEN
        1 + 5 * (rank() OVER (ORDER BY last_purchase_date NULLS LAST) - 1) // count(last_purchase_date) OVER ()
    END::INTEGER AS recency_score,
    CASE WHEN purchase_count IS NOT NULL THEN
        1 + 5 * (rank() OVER (ORDER BY purchase_count NULLS LAST) - 1) // count(purchase_count) OVER ()
    END::INTEGER AS frequency_score,
    CASE WHEN total_revenue IS NOT NULL THEN
        1 + 5 * (rank() OVER (ORDER BY round(total_revenue, 4) NULLS LAST) - 1) // count(total_revenue) OVER ()
    END::INTEGER AS money_score
FROM ${customer_value}
WHERE customer_id IS NOT NULL
