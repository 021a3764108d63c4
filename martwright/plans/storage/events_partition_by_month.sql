SELECT date_trunc('month', event_date)::DATE AS event_month, count(*) AS row_count, min(event_date) AS first_date,
       max(event_date) AS last_date, sum(revenue)::DECIMAL(20, 2) AS revenue
FROM raw_events
GROUP BY ALL
