SELECT *,
       CASE WHEN updated_at >= TIMESTAMP '2024-05-02 02:00:00' THEN DATE '2024-06-01'
            WHEN updated_at >= TIMESTAMP '2024-05-01 02:00:00' THEN DATE '2024-05-02'
            ELSE DATE '2024-05-01' END AS load_date
FROM src_orders
