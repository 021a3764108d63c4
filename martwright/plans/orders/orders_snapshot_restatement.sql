WITH batch AS (FROM src_orders WHERE updated_at >= TIMESTAMP '2024-05-15 02:00:00'),
stored AS (FROM src_orders EXCEPT ALL FROM batch),
deleted AS (FROM stored SEMI JOIN batch USING (order_id)),
summary AS (
    SELECT order_ts::DATE AS snapshot_date, country_code, count(*) AS total_orders,
           sum(order_amount)::DECIMAL(28, 2) AS total_revenue,
           count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders
    FROM (FROM src_orders EXCEPT ALL FROM deleted) WHERE order_ts IS NOT NULL GROUP BY ALL
)
SELECT *,
       EXISTS (FROM (FROM batch UNION ALL FROM deleted) c
               WHERE c.order_ts::DATE = s.snapshot_date AND c.country_code IS NOT DISTINCT FROM s.country_code)
           AS restated
FROM summary s
