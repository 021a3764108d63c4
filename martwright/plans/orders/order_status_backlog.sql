WITH lasting AS (
    SELECT order_id, updated_at, max(order_status) AS status FROM src_orders
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND order_status IS NOT NULL
    GROUP BY ALL
),
changes AS (FROM lasting QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at)),
stays AS (
    SELECT status, updated_at::DATE AS entered,
           (lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at))::DATE AS exited
    FROM changes
),
days AS (SELECT unnest(generate_series(min(entered), max(entered), INTERVAL 1 DAY))::DATE AS status_date FROM stays)
SELECT status_date, status AS order_status, count(*) FILTER (entered = status_date) AS entries,
       count(*) FILTER (exited = status_date) AS exits,
       count(*) FILTER (entered <= status_date AND coalesce(exited > status_date, true)) AS backlog
FROM days JOIN stays ON entered <= status_date AND coalesce(exited >= status_date, true)
GROUP BY 1, 2
