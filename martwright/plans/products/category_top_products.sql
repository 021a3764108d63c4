WITH lines AS (
    SELECT (SELECT date_trunc('month', min(order_date))::DATE FROM raw_orders o WHERE o.order_id = i.order_id)
               AS order_month,
           (SELECT max(category) FROM raw_products p WHERE p.product_id = i.product_id) AS category,
           product_id, quantity, quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0)) AS line_value
    FROM raw_order_items i
),
sales AS (
    SELECT order_month, category, product_id, sum(quantity)::BIGINT AS units, sum(line_value) AS net_revenue
    FROM lines WHERE order_month IS NOT NULL AND product_id IS NOT NULL AND line_value IS NOT NULL GROUP BY ALL
)
SELECT *, sum(net_revenue) OVER shelf AS category_revenue,
       (dense_rank() OVER (shelf ORDER BY net_revenue DESC))::INT AS revenue_rank
FROM sales
WINDOW shelf AS (PARTITION BY order_month, category)
QUALIFY revenue_rank <= 3
