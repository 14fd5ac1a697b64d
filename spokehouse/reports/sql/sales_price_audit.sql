WITH audited AS (
    SELECT product_id, list_price, (
        SELECT arg_max(p.price, p.ingested_at)
        FROM ${loaded_prices} p
        WHERE p.product_id = l.product_id AND p.ingested_at <= l.order_date::TIMESTAMP
    ) AS catalogue_price
    FROM ${sales_lines} l
)
SELECT product_id,
    count(*) AS line_count,
    count(*) FILTER (catalogue_price IS NULL) AS unpriced_count,
    count(*) FILTER (NOT isnan(list_price) AND catalogue_price - list_price > 0.005) AS below_count,
    count(*) FILTER (NOT isnan(list_price) AND list_price - catalogue_price > 0.005) AS above_count
FROM audited
GROUP BY 1
