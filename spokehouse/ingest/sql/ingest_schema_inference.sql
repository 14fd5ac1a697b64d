WITH headers AS (
    SELECT entity, file_name, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS column_name
    FROM ${landed_lines}
    WHERE is_header AND file_name = entity || '.csv'
)
SELECT entity, column_no::INTEGER AS column_no, column_name,
    CASE
        WHEN bool_and(list_contains(fits, 'int')) THEN 'int'
        WHEN bool_and(list_contains(fits, 'bigint')) THEN 'bigint'
        WHEN bool_and(list_contains(fits, 'double')) THEN 'double'
        WHEN bool_and(list_contains(fits, 'date')) THEN 'date'
        WHEN bool_and(list_contains(fits, 'timestamp')) THEN 'timestamp'
        WHEN bool_and(list_contains(fits, 'boolean')) THEN 'boolean'
        ELSE 'string'
    END AS data_type
FROM headers
LEFT JOIN ${landed_values} v USING (entity, file_name, column_no)
GROUP BY 1, 2, 3
