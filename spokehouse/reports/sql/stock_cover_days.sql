WITH dated AS (SELECT * FROM ${sales_lines} WHERE order_date IS NOT NULL),
sold AS (SELECT store_id, product_id, sum(quantity) AS units, max(order_date) AS last_sale_date FROM dated GROUP BY 1, 2)
SELECT store_id, product_id, quantity AS on_hand, coalesce(units, 0)::BIGINT AS units_sold, last_sale_date,
    CASE WHEN units > 0 THEN
        greatest(coalesce(quantity, 0), 0)::DOUBLE * (SELECT max(order_date) - min(order_date) + 1 FROM dated) / units
    END AS cover_days
FROM ${fact_inventory} s
FULL JOIN sold USING (store_id, product_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
