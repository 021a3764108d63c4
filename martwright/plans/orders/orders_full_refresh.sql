SELECT * EXCLUDE (updated_at), TIMESTAMP '2024-06-01 02:00:00' AS load_ts FROM src_orders
