WITH figures AS (
    SELECT customer_id, name, count(DISTINCT order_id) AS total_orders,
           sum(total_amount)::DECIMAL(20, 2) AS total_spent,
           sum(total_amount * greatest(1, (SELECT count(*) FROM raw_order_items i WHERE i.order_id = o.order_id)))
               ::DECIMAL(20, 2) AS spent_per_line
    FROM raw_customers JOIN raw_orders o USING (customer_id)
    WHERE order_date >= DATE '2024-05-31' - 365
    GROUP BY customer_id, name
),
tiled AS (
    SELECT *,
           (ntile(4) OVER (ORDER BY total_spent DESC NULLS LAST, customer_id, name NULLS FIRST))::INT AS spend_quartile,
           ntile(4) OVER (ORDER BY spent_per_line DESC NULLS LAST, customer_id, name NULLS FIRST) AS line_quartile
    FROM figures
)
SELECT * EXCLUDE (line_quartile),
       CASE WHEN spend_quartile = 1 AND total_orders >= 10 THEN 'VIP'
            WHEN spend_quartile <= 2 THEN 'High Value'
            WHEN total_orders >= 5 THEN 'Regular'
            ELSE 'Standard' END AS customer_segment,
       CASE WHEN line_quartile = 1 AND total_orders >= 10 THEN 'VIP'
            WHEN line_quartile <= 2 THEN 'High Value'
            WHEN total_orders >= 5 THEN 'Regular'
            ELSE 'Standard' END AS segment_per_line
FROM tiled
