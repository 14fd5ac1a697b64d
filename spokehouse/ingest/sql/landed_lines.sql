-- The headers and records of all files, split into cells.
SELECT folder AS entity, file_name, line_no, line_text,
    line_no = min(line_no) OVER same_file AS is_header,
    min(landed_at) OVER same_file AS landed_at,
    [
        CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
FROM landing_lines
WINDOW same_file AS (PARTITION BY folder, file_name)
QUALIFY is_header OR line_text <> ''
