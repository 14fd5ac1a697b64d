WITH RECURSIVE texts AS MATERIALIZED ${document_words},
placed AS (SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, doc_id,
           translate(string_agg(word, ' ') OVER ahead, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER ahead = 5),
sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
held AS (SELECT * FROM shingles JOIN sizes USING (row_no) WHERE doc_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT own.row_no, own.doc_id, other.doc_id AS partner
    FROM held own JOIN held other ON own.shingle = other.shingle AND own.row_no <> other.row_no
    GROUP BY own.row_no, own.doc_id, own.size, other.row_no, other.doc_id, other.size
    HAVING 100 * count(*) >= 80 * (own.size + other.size - count(*))),
reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, least(doc_id, smallest) AS component_id, coalesce(partners, 0) AS n_links
FROM texts
LEFT JOIN sizes USING (row_no)
LEFT JOIN (SELECT row_no, count(*) AS partners FROM links GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT doc_id, min(partner) AS smallest FROM reached GROUP BY doc_id) USING (doc_id)
