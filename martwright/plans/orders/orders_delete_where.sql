FROM src_orders WHERE (order_status = 'CANCELLED' AND order_ts < TIMESTAMP '2024-05-01') IS NOT TRUE
