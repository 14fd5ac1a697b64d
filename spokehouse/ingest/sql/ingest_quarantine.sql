WITH declared AS ${declared_columns},
misfits AS (
    SELECT DISTINCT entity, file_name, line_no, true AS has_bad_cell
    FROM ${landed_values} v
    JOIN declared USING (entity, column_no)
    WHERE NOT list_contains(fits, data_type)
),
checked AS (
    SELECT entity, file_name, line_text,
        CASE
            WHEN len(cells) < width THEN 'too_few_cells'
            WHEN len(cells) > width THEN 'too_many_cells'
            WHEN has_bad_cell THEN 'bad_cell'
        END AS reason
    FROM ${landed_lines} l
    JOIN (SELECT entity, count(*) AS width FROM declared GROUP BY 1) USING (entity)
    LEFT JOIN misfits USING (entity, file_name, line_no)
    WHERE NOT is_header
)
SELECT *, count(*) AS record_count
FROM checked
WHERE reason IS NOT NULL
GROUP BY ALL
