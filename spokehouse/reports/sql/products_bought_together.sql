WITH held AS (SELECT DISTINCT order_id, product_id FROM ${sales_lines}),
popularity AS (SELECT product_id, count(*) AS holders FROM held GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM held a
    JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
    HAVING count(*) >= 2
)
SELECT pairs.*, pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / a.holders / b.holders AS lift
FROM pairs
JOIN popularity a ON a.product_id = product_a
JOIN popularity b ON b.product_id = product_b
