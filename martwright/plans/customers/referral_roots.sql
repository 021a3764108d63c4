WITH RECURSIVE members AS (
    SELECT id, (SELECT min(referrer_id) FROM customer_referrals WHERE customer_id = id) AS referrer
    FROM (SELECT customer_id AS id FROM customer_referrals UNION SELECT referrer_id FROM customer_referrals)
    WHERE id IS NOT NULL
),
descent AS (
    SELECT id, id AS root_id, 0 AS depth FROM members WHERE referrer IS NULL
    UNION ALL
    SELECT members.id, root_id, depth + 1 FROM members JOIN descent ON referrer = descent.id
)
SELECT id AS customer_id, root_id, depth, root_id IS NULL AS reaches_cycle
FROM members LEFT JOIN descent USING (id)
