WITH members AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
    FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY ALL
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since_signup, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention_rate,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM cohorts JOIN raw_orders USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY 1, 2, 3
