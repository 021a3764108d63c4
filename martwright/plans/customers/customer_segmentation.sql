-- Quotients are taken in whole numbers, because DuckDB divides decimals as doubles.
WITH figures AS (
    SELECT customer_id, name, count(DISTINCT order_id) AS total_orders,
           sum(total_amount)::DECIMAL(12, 2) AS total_spent,
           max(order_date) AS last_order_date, min(order_date) AS first_order_date,
           (sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(quantity)) // nullif(2 * count(quantity), 0))
            * 0.01)::DECIMAL(5, 2) AS avg_items_per_order
    FROM raw_customers JOIN raw_orders USING (customer_id) LEFT JOIN raw_order_items USING (order_id)
    WHERE order_date >= DATE '2024-05-31' - 365
    GROUP BY customer_id, name
),
placed AS (
    SELECT *, (ntile(4) OVER by_spend)::INT AS spend_quartile, rank() OVER by_orders AS order_rank,
           lag(total_spent) OVER by_spend AS next_higher_spent, row_number() OVER by_spend AS place,
           (last_order_date - first_order_date)::INT AS span, abs(total_spent * 100)::HUGEINT AS cents
    FROM figures
    WINDOW by_spend AS (ORDER BY total_spent DESC NULLS LAST, customer_id, name NULLS FIRST),
           by_orders AS (ORDER BY total_orders DESC)
)
SELECT * EXCLUDE (place, span, cents),
       CASE WHEN spend_quartile = 1 AND total_orders >= 10 THEN 'VIP'
            WHEN spend_quartile <= 2 THEN 'High Value'
            WHEN total_orders >= 5 THEN 'Regular'
            ELSE 'Standard' END AS customer_segment,
       span AS customer_lifetime_days,
       (sign(total_spent) * (((200000000000 * cents + span) // (2 * span) * 30 + 50000000000) // 100000000000)
        * 0.01)::DECIMAL(10, 2) AS monthly_avg_spend,
       row_number() OVER (PARTITION BY customer_segment ORDER BY place) AS segment_rank
FROM placed
WHERE span > 0
