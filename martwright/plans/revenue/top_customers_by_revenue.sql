WITH booked AS (
    SELECT o.*, coalesce(order_amount, 0)::DECIMAL(26, 2) * coalesce(rate_to_usd, 1)::DECIMAL(12, 6) AS usd
    FROM bi_orders o
    LEFT JOIN bi_fx_rates r ON r.currency_code = o.currency_code AND rate_date = order_ts::DATE
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, (row_number() OVER (ORDER BY sum(usd) DESC, customer_id))::INT AS revenue_position,
       sum(usd) AS revenue_usd, count(*) AS orders_count
FROM booked
GROUP BY customer_id
QUALIFY revenue_position <= 100
