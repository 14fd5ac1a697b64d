WITH RECURSIVE people AS (SELECT staff_id, manager_id FROM ${clean_staffs} WHERE staff_id IS NOT NULL),
sold AS (SELECT staff_id AS member_id, sum(net_amount) AS revenue FROM ${sales_lines} GROUP BY 1),
teams AS (
    SELECT staff_id, staff_id AS member_id FROM people
    UNION
    SELECT t.staff_id, p.staff_id FROM teams t JOIN people p ON p.manager_id = t.member_id
)
SELECT staff_id,
    count(*) AS team_size,
    coalesce(sum(revenue) FILTER (member_id = staff_id), 0) AS own_revenue,
    coalesce(sum(revenue), 0) AS team_revenue
FROM teams
LEFT JOIN sold USING (member_id)
GROUP BY 1
