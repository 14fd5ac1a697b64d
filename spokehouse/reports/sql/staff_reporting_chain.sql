WITH RECURSIVE people AS (SELECT staff_id, manager_id FROM ${clean_staffs} WHERE staff_id IS NOT NULL),
chains AS (
    SELECT staff_id, staff_id AS head_id, 0 AS depth, staff_id::VARCHAR AS chain_ids
    FROM people
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT staff_id FROM people)
    UNION ALL
    SELECT p.staff_id, head_id, depth + 1, chain_ids || '>' || p.staff_id
    FROM chains c
    JOIN people p ON p.manager_id = c.staff_id
)
SELECT staff_id, head_id, depth, chain_ids, head_id IS NULL AS loops
FROM people
LEFT JOIN chains USING (staff_id)
