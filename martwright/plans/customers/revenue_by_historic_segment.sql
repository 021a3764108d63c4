WITH lasting AS (
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT date_trunc('month', order_ts)::DATE AS order_month, coalesce(change_type <> 'D', false) AS customer_known,
       if(change_type <> 'D', segment, NULL) AS segment, currency_code,
       count(*) AS order_count, sum(order_amount)::DECIMAL(28, 2) AS revenue
FROM bi_orders o ASOF LEFT JOIN lasting c ON o.customer_id = c.customer_id AND order_ts >= changed_at
WHERE order_ts IS NOT NULL
GROUP BY ALL
