WITH expected AS (SELECT entity, list(column_name ORDER BY column_no) AS declared FROM ${declared_columns} GROUP BY 1),
headers AS (SELECT *, [lower(cell) FOR cell IN cells] AS lowered FROM ${landed_lines} WHERE is_header)
SELECT entity, file_name, array_to_string(lowered, ',') AS standard_header,
    CASE
        WHEN list_unique(lowered) < len(lowered) THEN 'collision'
        WHEN NOT list_has_all(lowered, declared) THEN 'missing_columns'
        WHEN NOT list_has_all(declared, lowered) THEN 'extra_columns'
        WHEN lowered <> declared THEN 'reordered'
        WHEN lowered <> cells THEN 'case_only'
        ELSE 'ok'
    END AS verdict
FROM headers
JOIN expected USING (entity)
