-- A row is loaded by the first run after its update, and stays unless a later run brings its order again.
WITH loaded AS (
    SELECT * EXCLUDE (updated_at),
           greatest(TIMESTAMP '2024-05-01 02:00:00', (updated_at - INTERVAL 2 HOUR)::DATE + INTERVAL 26 HOUR) AS load_ts
    FROM src_orders
)
FROM loaded
WHERE load_ts <= TIMESTAMP '2024-05-04 02:00:00'
QUALIFY order_id IS NULL OR load_ts = max(load_ts) OVER (PARTITION BY order_id)
