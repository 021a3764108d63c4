SELECT customer_id, name, event_type, event_date, revenue,
       TIMESTAMP '2024-05-31 12:00:00' AS processed_date, coalesce(source, 'direct') AS source
FROM raw_events JOIN raw_customers USING (customer_id)
WHERE event_type IN ('purchase', 'view', 'cart_add') AND event_date >= DATE '2024-02-29'
