SELECT *, 'bi_orders' AS source_table FROM bi_orders
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at), 'src_orders' AS source_table FROM src_orders
