WITH readings (after_build, processed_date) AS (
    VALUES (1, TIMESTAMP '2024-04-30 12:00:00'),
           (2, TIMESTAMP '2024-04-30 12:00:00'),
           (3, TIMESTAMP '2024-05-31 12:00:00')
)
SELECT after_build, event_type, processed_date, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       min(event_date) AS first_event_date, sum(revenue)::DECIMAL(28, 2) AS total_revenue
FROM raw_events JOIN raw_customers USING (customer_id) JOIN readings ON event_date >= processed_date::DATE - 90
WHERE event_type IN ('purchase', 'view', 'cart_add')
GROUP BY ALL
