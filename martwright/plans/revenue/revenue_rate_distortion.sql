WITH rated AS (
    SELECT *,
           coalesce((SELECT sum(coalesce(rate_to_usd, 1)) FROM bi_fx_rates r
                     WHERE r.currency_code = o.currency_code AND rate_date = o.order_ts::DATE), 1) AS booked_rate,
           if(currency_code = 'USD', 1,
              (SELECT max({'day': rate_date, 'rate': rate_to_usd}).rate FROM bi_fx_rates r
               WHERE r.currency_code = o.currency_code AND rate_date <= o.order_ts::DATE
                 AND rate_to_usd IS NOT NULL))::DECIMAL(20, 6) AS fair_rate
    FROM bi_orders o
    WHERE order_ts IS NOT NULL AND order_amount IS NOT NULL
)
SELECT date_trunc('month', order_ts)::DATE AS order_month, currency_code, count(*) AS order_count,
       count(*) - count(fair_rate) AS unrated_orders,
       count(*) FILTER (booked_rate <> fair_rate AND order_amount <> 0) AS distorted_orders,
       coalesce(sum(order_amount * fair_rate), 0) AS fair_usd,
       coalesce(sum(order_amount * (booked_rate - fair_rate)), 0) AS overstated_usd
FROM rated
GROUP BY 1, 2
