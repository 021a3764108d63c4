WITH runs (run_ts) AS (VALUES (TIMESTAMP '2024-05-02 02:00:00'), (TIMESTAMP '2024-05-03 02:00:00')),
seen AS (
    SELECT *,
           greatest(TIMESTAMP '2024-05-01 02:00:00', (updated_at - INTERVAL 2 HOUR)::DATE + INTERVAL 26 HOUR) AS load_ts
    FROM src_orders JOIN runs ON coalesce(updated_at < run_ts, true)
),
marts AS (FROM seen QUALIFY order_id IS NULL OR load_ts = max(load_ts) OVER (PARTITION BY run_ts, order_id)),
latest AS (FROM marts WHERE run_ts = (SELECT max(run_ts) FROM runs)),
taken AS (
    SELECT *, false AS backfilled FROM marts WHERE order_ts::DATE = run_ts::DATE
    UNION ALL
    SELECT *, true FROM latest WHERE order_ts::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-05-01'
)
SELECT order_ts::DATE AS snapshot_date, country_code, count(*) AS total_orders,
       sum(order_amount)::DECIMAL(28, 2) AS total_revenue,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders, backfilled,
       (SELECT count(*) FROM latest WHERE order_id IS NULL OR order_amount < 0) AS invalid_rows
FROM taken
GROUP BY 1, 2, backfilled
