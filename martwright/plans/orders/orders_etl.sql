WITH runs (run_ts, last_full_ts) AS (
    VALUES (TIMESTAMP '2024-04-29 02:00:00', TIMESTAMP '2024-04-29 02:00:00'),
           (TIMESTAMP '2024-04-30 02:00:00', TIMESTAMP '2024-04-29 02:00:00'),
           (TIMESTAMP '2024-05-01 02:00:00', TIMESTAMP '2024-05-01 02:00:00'),
           (TIMESTAMP '2024-05-02 02:00:00', TIMESTAMP '2024-05-01 02:00:00'),
           (TIMESTAMP '2024-05-03 02:00:00', TIMESTAMP '2024-05-01 02:00:00')
),
seen AS (
    SELECT *, greatest(last_full_ts, (updated_at - INTERVAL 2 HOUR)::DATE + INTERVAL 26 HOUR) AS load_ts
    FROM src_orders JOIN runs ON coalesce(updated_at < run_ts, true)
),
marts AS (FROM seen QUALIFY order_id IS NULL OR load_ts = max(load_ts) OVER (PARTITION BY run_ts, order_id)),
snapshots AS (
    SELECT run_ts, country_code, count(*) AS total_orders,
           sum(order_amount)::DECIMAL(28, 2) AS total_revenue,
           count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders
    FROM marts WHERE order_ts::DATE = run_ts::DATE GROUP BY ALL
)
SELECT run_ts::DATE AS snapshot_date, if(run_ts = last_full_ts, 'full', 'incremental') AS load_mode,
       (SELECT count(*) FROM marts m WHERE m.run_ts = runs.run_ts) AS mart_rows,
       (SELECT count(*) FROM marts m WHERE m.run_ts = runs.run_ts AND (order_id IS NULL OR order_amount < 0))
           AS invalid_rows,
       country_code, total_orders, total_revenue, cancelled_orders
FROM runs LEFT JOIN snapshots USING (run_ts)
