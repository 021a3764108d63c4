WITH counts AS (
    SELECT count(*) - count(order_id) AS null_order_id, count(*) FILTER (order_amount < 0) AS negative_amount,
           count(*) FILTER (order_id IS NULL OR order_amount < 0) AS invalid_row,
           count(*) - count(order_ts) AS null_order_ts, count(*) - count(updated_at) AS null_updated_at,
           count(*) AS checked_rows
    FROM src_orders
)
SELECT rule_name, failed_rows, checked_rows, TIMESTAMP '2024-06-01 02:00:00' AS run_ts
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule_name VALUE failed_rows)
