WITH matched AS (
    SELECT o.*,
           (SELECT max({'day': rate_date, 'rate': rate_to_usd}) FROM bi_fx_rates r
            WHERE r.currency_code = o.currency_code AND rate_date <= o.order_ts::DATE
              AND rate_to_usd IS NOT NULL) AS latest
    FROM bi_orders o
)
SELECT order_id, order_ts, currency_code, order_amount,
       if(currency_code = 'USD', NULL, latest.day) AS rate_date,
       if(currency_code = 'USD', 1, latest.rate)::DECIMAL(12, 6) AS rate_to_usd,
       (order_amount::DECIMAL(26, 2) * rate_to_usd)::DECIMAL(31, 8) AS amount_usd
FROM matched
