WITH texts AS MATERIALIZED ${document_words},
placed AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER ahead AS wording FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, wording) > 1),
covered AS (SELECT row_no, unnest(range(place, place + 8)) AS place FROM repeated),
repeats AS (SELECT row_no, count(DISTINCT place) AS repeated_words FROM covered GROUP BY row_no),
split AS (SELECT row_no, source, (doc_id, md5(text)) AS document, string_split(text, chr(10)) AS lines FROM texts),
lines AS (SELECT row_no, source, document, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split),
normalised AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_replace(regexp_replace(lower(line), '[^\pL\pN]+', '', 'g'), '\pN+', '0', 'g') AS letters
    FROM lines),
judged AS (
    SELECT *, count(DISTINCT document) OVER (PARTITION BY source, letters) AS holders,
           letters <> '' AND holders > 3 AS is_boilerplate
    FROM normalised),
by_lines AS (
    SELECT row_no, count(line) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
           count(*) FILTER (is_boilerplate) AS n_removed_lines,
           coalesce(sum(line_words) FILTER (NOT is_boilerplate), 0)::BIGINT AS n_kept_words,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS kept_text
    FROM judged GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(repeated_words, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_kept_words >= 20 AND 2 * n_kept_words >= n_words AS kept,
       n_removed_lines, n_kept_words, kept_text
FROM texts JOIN by_lines USING (row_no) LEFT JOIN repeats USING (row_no)
