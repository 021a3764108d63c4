WITH activity AS (
    SELECT customer_id, name, event_type, event_date, revenue, coalesce(source, 'direct') AS source
    FROM raw_events JOIN raw_customers USING (customer_id)
    WHERE event_type IN ('purchase', 'view', 'cart_add')
),
by_days AS (FROM activity WHERE event_date >= DATE '2024-03-02'),
by_months AS (FROM activity WHERE event_date >= DATE '2024-02-29'),
by_instant AS (
    SELECT left(customer_id, 50), left(name, 100), event_type, event_date, revenue, left(source, 50)
    FROM activity WHERE event_date >= DATE '2024-03-01'
)
SELECT 'days' AS left_variant, 'instant' AS right_variant,
       (SELECT count(*) FROM (FROM by_days INTERSECT ALL FROM by_instant)) AS common_rows,
       (SELECT count(*) FROM (FROM by_days EXCEPT ALL FROM by_instant)) AS left_only_rows,
       (SELECT count(*) FROM (FROM by_instant EXCEPT ALL FROM by_days)) AS right_only_rows
UNION ALL
SELECT 'days' AS left_variant, 'months' AS right_variant,
       (SELECT count(*) FROM (FROM by_days INTERSECT ALL FROM by_months)) AS common_rows,
       (SELECT count(*) FROM (FROM by_days EXCEPT ALL FROM by_months)) AS left_only_rows,
       (SELECT count(*) FROM (FROM by_months EXCEPT ALL FROM by_days)) AS right_only_rows
UNION ALL
SELECT 'instant' AS left_variant, 'months' AS right_variant,
       (SELECT count(*) FROM (FROM by_instant INTERSECT ALL FROM by_months)) AS common_rows,
       (SELECT count(*) FROM (FROM by_instant EXCEPT ALL FROM by_months)) AS left_only_rows,
       (SELECT count(*) FROM (FROM by_months EXCEPT ALL FROM by_instant)) AS right_only_rows
