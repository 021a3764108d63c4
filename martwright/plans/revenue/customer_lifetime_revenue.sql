WITH booked AS (
    SELECT o.*, order_amount::DECIMAL(26, 2) * coalesce(rate_to_usd, 1)::DECIMAL(12, 6) AS usd
    FROM bi_orders o
    LEFT JOIN bi_fx_rates r ON r.currency_code = o.currency_code AND rate_date = order_ts::DATE
),
per_day AS (
    SELECT customer_id, order_ts::DATE::TIMESTAMP AS order_date, count(*) AS orders_count, sum(usd) AS revenue_usd,
           sum(if(order_status = 'CANCELLED', usd, 0)) AS cancelled_usd,
           count(DISTINCT order_id) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
           max(order_ts) AS last_order_ts
    FROM booked GROUP BY ALL
)
SELECT *,
       sum(revenue_usd) OVER (timeline ROWS UNBOUNDED PRECEDING) AS lifetime_revenue_usd,
       sum(revenue_usd) OVER (timeline ROWS 6 PRECEDING) AS rev_7d_rolling_usd,
       (dense_rank() OVER best_first)::INT AS daily_revenue_rank,
       CASE WHEN lifetime_revenue_usd >= 10000 THEN 'PLATINUM'
            WHEN lifetime_revenue_usd >= 5000 THEN 'GOLD'
            WHEN lifetime_revenue_usd >= 1000 THEN 'SILVER'
            ELSE 'BRONZE' END AS loyalty_segment,
       (rev_7d_rolling_usd IS NOT DISTINCT FROM 0)::INT AS risk_of_churn_flag
FROM per_day
WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST),
       best_first AS (PARTITION BY customer_id ORDER BY revenue_usd DESC NULLS FIRST)
QUALIFY daily_revenue_rank <= 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST
