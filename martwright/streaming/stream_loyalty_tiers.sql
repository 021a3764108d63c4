WITH booked AS (
    SELECT o.*, coalesce(order_amount, 0)::DECIMAL(26, 2) * coalesce(rate_to_usd, 1)::DECIMAL(12, 6) AS usd
    FROM bi_orders o
    LEFT JOIN bi_fx_rates r ON r.currency_code = o.currency_code AND rate_date = order_ts::DATE
    WHERE customer_id IS NOT NULL
),
totals AS (
    SELECT customer_id, count(*) AS orders_count, sum(usd) AS earned, max(order_ts) AS last_order_ts
    FROM booked GROUP BY ALL
)
SELECT customer_id, orders_count, earned AS lifetime_revenue_usd, last_order_ts,
       CASE WHEN earned >= 10000 THEN 'PLATINUM'
            WHEN earned >= 5000 THEN 'GOLD'
            WHEN earned >= 1000 THEN 'SILVER'
            ELSE 'BRONZE' END AS loyalty_segment
FROM totals
