WITH lasting AS (
    SELECT order_id, updated_at, max(order_status) AS status FROM src_orders
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND order_status IS NOT NULL
    GROUP BY ALL
),
stays AS (FROM lasting QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at)),
moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER life AS to_status,
           (epoch_us(lead(updated_at) OVER life) - epoch_us(updated_at)) // 1000000 AS duration
    FROM stays
    WINDOW life AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
       avg(duration) AS mean_seconds, list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds,
       max(duration) AS max_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY 1, 2
