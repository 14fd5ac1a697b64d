WITH lines AS (SELECT * FROM ${landed_lines} WHERE entity = 'customers'),
declared AS (SELECT column_no, column_name FROM ${declared_columns} WHERE entity = 'customers'),
header_cells AS (
    SELECT file_name, generate_subscripts(cells, 1) AS cell_no, lower(unnest(cells)) AS name FROM lines WHERE is_header
),
places AS (
    SELECT file_name, column_name, cell_no
    FROM (SELECT *, name IN (SELECT column_name FROM declared) AS is_declared FROM header_cells)
    JOIN declared ON name = column_name OR (cell_no = column_no AND NOT is_declared)
    QUALIFY row_number() OVER (PARTITION BY file_name, column_name ORDER BY is_declared DESC, cell_no) = 1
),
named AS (
    SELECT file_name, line_no, map(list(column_name), list(nullif(nullif(cells[cell_no], ''), 'NULL'))) AS cell
    FROM lines
    JOIN places USING (file_name)
    WHERE NOT is_header
    GROUP BY 1, 2
)
SELECT try_cast(regexp_extract(cell['customer_id'], '^[+-]?\d+$') AS BIGINT) AS customer_id,
    cell['first_name'] AS first_name,
    cell['last_name'] AS last_name,
    cell['email'] AS email,
    cell['phone'] AS phone,
    cell['city'] AS city,
    cell['state'] AS state,
    cell['zip_code'] AS zip_code,
    file_name
FROM named
