WITH counts AS (SELECT * FROM raw_stocks WHERE store_id IS NOT NULL AND product_id IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), max(ingested_at), INTERVAL 1 MONTH))::DATE
        AS snapshot_month
    FROM counts
),
snapshots AS (
    SELECT *
    FROM calendar
    JOIN counts ON ingested_at < snapshot_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_month, store_id, product_id ORDER BY ingested_at DESC, quantity DESC NULLS LAST
    ) = 1
)
SELECT store_id, snapshot_month,
    count(*) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(*) FILTER (quantity <= 0) AS out_of_stock_count
FROM snapshots
GROUP BY 1, 2
