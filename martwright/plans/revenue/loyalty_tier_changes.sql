WITH booked AS (
    SELECT o.*, coalesce(order_amount, 0)::DECIMAL(26, 2) * coalesce(rate_to_usd, 1)::DECIMAL(12, 6) AS usd
    FROM bi_orders o
    LEFT JOIN bi_fx_rates r ON r.currency_code = o.currency_code AND rate_date = order_ts::DATE
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
),
running AS (
    SELECT DISTINCT customer_id, order_ts::DATE AS change_date,
           sum(usd) OVER (PARTITION BY customer_id ORDER BY order_ts::DATE) AS earned
    FROM booked
),
tiers AS (
    SELECT *,
           CASE WHEN earned >= 10000 THEN 'PLATINUM'
                WHEN earned >= 5000 THEN 'GOLD'
                WHEN earned >= 1000 THEN 'SILVER'
                ELSE 'BRONZE' END AS tier
    FROM running
)
SELECT customer_id, change_date,
       lag(tier, 1, 'BRONZE') OVER (PARTITION BY customer_id ORDER BY change_date) AS previous_segment,
       tier AS loyalty_segment, earned AS lifetime_revenue_usd
FROM tiers
QUALIFY previous_segment <> tier
