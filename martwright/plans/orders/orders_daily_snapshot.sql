SELECT order_ts::DATE AS snapshot_date, country_code, count(*) AS total_orders,
       sum(order_amount)::DECIMAL(28, 2) AS total_revenue,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders
FROM src_orders
WHERE order_ts::DATE IN (DATE '2024-05-01', DATE '2024-05-02')
GROUP BY ALL
