-- Every cell of every record that has a value, with the types that it fits.
SELECT *, list_distinct([
    CASE WHEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL THEN 'int' END,
    CASE WHEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'bigint' END,
    CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN 'double' END,
    CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL THEN 'date' END,
    CASE
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]\d\d?:\d\d.*)?') AND try_cast(cell AS TIMESTAMP) IS NOT NULL
        THEN 'timestamp'
    END,
    CASE WHEN lower(cell) IN ('true', 'false') THEN 'boolean' END,
    'string'
]) AS fits
FROM (
    SELECT entity, file_name, line_no, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
    FROM ${landed_lines}
    WHERE NOT is_header
)
WHERE cell NOT IN ('', 'NULL')
