WITH declared AS ${declared_columns},
all_columns AS (
    SELECT * FROM declared
    UNION ALL
    SELECT * FROM ${ingest_schema_inference} WHERE entity NOT IN (SELECT entity FROM declared)
),
sizes AS (SELECT entity, count(*) FILTER (NOT is_header) AS row_count FROM ${landed_lines} GROUP BY 1),
typed AS (
    SELECT entity, column_no,
        CASE
            WHEN data_type IN ('int', 'bigint') THEN try_cast(cell AS BIGINT)::VARCHAR
            WHEN data_type = 'double' THEN (try_cast(cell AS DOUBLE) + 0)::VARCHAR
            WHEN data_type = 'timestamp' THEN try_cast(cell AS TIMESTAMP)::VARCHAR
            WHEN data_type = 'boolean' THEN lower(cell)
            ELSE cell
        END AS typed_value
    FROM ${landed_values} v
    JOIN all_columns USING (entity, column_no)
    WHERE list_contains(fits, data_type)
)
SELECT entity, lower(column_name) AS column_name, row_count,
    row_count - count(typed_value) AS null_count,
    count(DISTINCT typed_value) AS distinct_count
FROM all_columns
JOIN sizes USING (entity)
LEFT JOIN typed USING (entity, column_no)
GROUP BY 1, 2, 3
