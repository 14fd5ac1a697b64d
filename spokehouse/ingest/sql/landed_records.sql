-- Every record of a declared entity, with a map from column names to the cells that fit their column.
WITH fitting AS (
    SELECT entity, file_name, line_no, map(list(column_name), list(cell)) AS cell
    FROM ${landed_values} v
    JOIN ${declared_columns} d USING (entity, column_no)
    WHERE list_contains(fits, data_type)
    GROUP BY 1, 2, 3
)
SELECT entity, file_name, landed_at, cell
FROM ${landed_lines} l
LEFT JOIN fitting USING (entity, file_name, line_no)
WHERE NOT is_header
