WITH messages AS (
    SELECT 'order_feed' AS feed_name, changed_at, received_at FROM order_feed
    UNION ALL
    SELECT 'stock_feed', changed_at, received_at FROM stock_feed
),
arrivals AS (
    SELECT feed_name, received_at, max(max(changed_at)) OVER (
        PARTITION BY feed_name ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM messages
    GROUP BY 1, 2
)
SELECT feed_name, received_at::DATE AS received_date,
    count(*) AS row_count,
    count(*) - count(changed_at) AS untimed_count,
    count(*) FILTER (changed_at < newest_before - INTERVAL 10 MINUTE) AS late_count,
    floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM messages
JOIN arrivals USING (feed_name, received_at)
GROUP BY 1, 2
