SELECT order_ts::DATE AS snapshot_date,
       count(*) - count(*) FILTER (updated_at >= order_ts::DATE + INTERVAL '2 hours') AS rows_same_day,
       count(*) - count(*) FILTER (updated_at >= order_ts::DATE + INTERVAL '1 day 2 hours') AS rows_next_day,
       count(*) - count(*) FILTER (updated_at >= order_ts::DATE + INTERVAL '7 days 2 hours') AS rows_after_week,
       count(*) AS rows_final
FROM src_orders
WHERE order_ts IS NOT NULL
GROUP BY 1
