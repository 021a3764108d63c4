WITH overview AS (
    SELECT customer_id, name,
           (SELECT count(*) FROM raw_orders o WHERE o.customer_id = c.customer_id) AS order_count,
           (SELECT coalesce(sum(total_amount), 0) FROM raw_orders o WHERE o.customer_id = c.customer_id)
               ::DECIMAL(20, 2) AS total_spent,
           (SELECT max(order_date) FROM raw_orders o WHERE o.customer_id = c.customer_id) AS last_order_date,
           (SELECT count(*) FROM raw_events e
            WHERE e.customer_id = c.customer_id AND event_type IN ('purchase', 'view', 'cart_add')
              AND event_date >= DATE '2024-05-31' - 90) AS recent_events,
           (SELECT count(*) FROM bi_raw_events WHERE user_id = c.customer_id) AS click_events,
           (SELECT max(event_ts) FROM bi_raw_events WHERE user_id = c.customer_id) AS last_click_ts
    FROM (SELECT customer_id, max(name) AS name FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY ALL) c
)
SELECT *, recent_events = 0 AS is_inactive FROM overview
