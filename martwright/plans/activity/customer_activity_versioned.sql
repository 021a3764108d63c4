WITH loads (run_ts, next_run_ts) AS (
    VALUES (TIMESTAMP '2024-04-30 12:00:00', TIMESTAMP '2024-05-31 12:00:00'),
           (TIMESTAMP '2024-05-31 12:00:00', TIMESTAMP '9999-12-31 00:00:00')
)
SELECT left(customer_id, 50) AS customer_id, left(name, 100) AS name, event_type, event_date, revenue,
       run_ts AS processed_date, left(coalesce(source, 'direct'), 50) AS source,
       run_ts AS valid_from, next_run_ts AS valid_to
FROM raw_events
JOIN raw_customers USING (customer_id)
JOIN loads ON event_date >= run_ts - INTERVAL 3 MONTH
WHERE event_type IN ('purchase', 'view', 'cart_add')
