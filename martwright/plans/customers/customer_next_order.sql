SELECT customer_id, order_id, order_ts, lead(order_id) OVER timeline AS next_order_id,
       lead(order_ts) OVER timeline AS next_order_ts, (next_order_ts::DATE - order_ts::DATE)::INT AS days_to_next
FROM bi_orders
WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_ts, order_id NULLS LAST)
