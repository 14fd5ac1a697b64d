WITH RECURSIVE people AS (
    SELECT customer_id, lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM ${clean_customers}
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM people a JOIN people b USING (email) WHERE email LIKE '%@%'
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (phone) WHERE length(phone) >= 7
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM people
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY 1
