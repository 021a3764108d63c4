SELECT order_ts::DATE AS snapshot_date, country_code, count(*) AS total_orders,
       sum(order_amount)::DECIMAL(28, 2) AS total_revenue,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders
FROM bi_orders
WHERE order_ts IS NOT NULL
GROUP BY ALL
