SELECT 'raw_orders' AS table_name,
       CASE WHEN order_date >= DATE '2024-07-01' THEN 'default'
            WHEN order_date >= DATE '2024-04-01' THEN '2024-04-01'
            WHEN order_date >= DATE '2024-01-01' THEN '2024-01-01'
            WHEN order_date >= DATE '2023-07-01' THEN '2023-07-01'
            WHEN order_date >= DATE '2023-01-01' THEN '2023-01-01'
            ELSE 'default' END AS range_start,
       count(*) AS row_count, min(order_date)::VARCHAR AS min_value, max(order_date)::VARCHAR AS max_value
FROM raw_orders GROUP BY ALL
UNION ALL
SELECT 'raw_order_items', if(quantity BETWEEN 0 AND 99, (quantity // 5 * 5)::VARCHAR, 'default'),
       count(*), min(quantity)::VARCHAR, max(quantity)::VARCHAR
FROM raw_order_items GROUP BY ALL
