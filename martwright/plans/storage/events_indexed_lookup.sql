SELECT 'customer' AS lookup_kind, * FROM raw_events WHERE customer_id = 'C2'
UNION ALL
SELECT 'dates', * FROM raw_events WHERE event_date >= DATE '2024-03-01' AND event_date < DATE '2024-03-08'
