WITH files AS (
    SELECT entity, file_name, landed_at, list_sort(list(line_text)) AS records
    FROM ${landed_lines}
    WHERE NOT is_header
    GROUP BY 1, 2, 3
)
SELECT entity, file_name,
    first(file_name) OVER (PARTITION BY entity, records ORDER BY landed_at, file_name) AS original_file,
    len(records) AS record_count
FROM files
QUALIFY file_name <> original_file
