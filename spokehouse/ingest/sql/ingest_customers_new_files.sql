SELECT * EXCLUDE (ingested_at), CASE WHEN ingested_at < TIMESTAMP '2024-01-01' THEN 1 ELSE 3 END AS run_no
FROM ${landed_customers}
