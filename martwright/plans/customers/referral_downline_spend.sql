WITH RECURSIVE members AS (
    SELECT id, (SELECT min(referrer_id) FROM customer_referrals WHERE customer_id = id) AS referrer
    FROM (SELECT customer_id AS id FROM customer_referrals UNION SELECT referrer_id FROM customer_referrals)
    WHERE id IS NOT NULL
),
descent AS (
    SELECT id, []::VARCHAR[] AS upline FROM members WHERE referrer IS NULL
    UNION ALL
    SELECT members.id, list_prepend(descent.id, upline) FROM members JOIN descent ON referrer = descent.id
),
spending AS (
    SELECT *, (SELECT coalesce(sum(total_amount), 0) FROM raw_orders WHERE customer_id = id) AS spend FROM descent
),
below AS (SELECT unnest(upline) AS id, generate_subscripts(upline, 1) AS links, spend FROM spending)
SELECT id AS customer_id, spending.spend::DECIMAL(20, 2) AS own_spend,
       count(*) FILTER (links = 1) AS direct_referrals, count(links) AS downline_size,
       coalesce(max(links), 0)::INT AS downline_levels,
       coalesce(sum(below.spend), 0)::DECIMAL(30, 2) AS downline_spend
FROM spending LEFT JOIN below USING (id)
GROUP BY 1, 2
