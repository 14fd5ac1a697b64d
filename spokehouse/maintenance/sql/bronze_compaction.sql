WITH declared AS ${declared_columns},
widths AS (SELECT entity, count(*) AS width FROM declared GROUP BY 1),
typed AS (
    SELECT entity, file_name, line_no, count(*) AS filled,
        list(
            column_no || ':' || CASE
                WHEN data_type IN ('int', 'bigint') THEN try_cast(cell AS BIGINT)::VARCHAR
                WHEN data_type = 'double' THEN (try_cast(cell AS DOUBLE) + 0)::VARCHAR
                ELSE cell
            END
            ORDER BY column_no
        ) AS typed_values
    FROM ${landed_values} v
    JOIN declared USING (entity, column_no)
    WHERE list_contains(fits, data_type)
    GROUP BY 1, 2, 3
)
SELECT entity, file_name,
    CASE WHEN landed_at < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END AS run_no,
    landed_at AS ingested_at,
    count(*) AS row_count,
    count(DISTINCT coalesce(typed_values, [])) AS distinct_count,
    sum(width - coalesce(filled, 0))::BIGINT AS null_count
FROM ${landed_lines} l
JOIN widths USING (entity)
LEFT JOIN typed USING (entity, file_name, line_no)
WHERE NOT is_header
GROUP BY 1, 2, 3, 4
