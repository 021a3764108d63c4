SELECT count(*) FILTER (order_id IS NULL OR order_amount < 0) AS invalid_rows FROM src_orders
