WITH booked AS (
    SELECT o.*, coalesce(order_amount, 0)::DECIMAL(26, 2) * coalesce(rate_to_usd, 1)::DECIMAL(12, 6) AS usd
    FROM bi_orders o
    LEFT JOIN bi_fx_rates r ON r.currency_code = o.currency_code AND rate_date = order_ts::DATE
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
),
per_day AS (SELECT customer_id, order_ts::DATE AS order_date, sum(usd) AS revenue_usd FROM booked GROUP BY ALL)
SELECT *,
       sum(revenue_usd) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING) AS calendar_7d_usd,
       sum(revenue_usd) OVER (timeline ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS centred_3_rows_usd
FROM per_day
WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date)
