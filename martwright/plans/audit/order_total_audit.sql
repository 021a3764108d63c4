WITH lines AS (
    SELECT order_id, quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0)) AS line_value
    FROM raw_order_items
),
sums AS (
    SELECT order_id, count(*) AS line_count,
           if(count(line_value) = count(*), round(sum(line_value), 2), NULL)::DECIMAL(36, 2) AS lines_total
    FROM lines GROUP BY order_id
)
SELECT order_id, total_amount, coalesce(line_count, 0) AS line_count, lines_total,
       (total_amount - lines_total)::DECIMAL(37, 2) AS difference,
       CASE WHEN line_count IS NULL THEN 'no_lines' WHEN difference IS NULL THEN 'incomplete' ELSE 'mismatch' END
           AS finding
FROM raw_orders LEFT JOIN sums USING (order_id)
WHERE difference IS DISTINCT FROM 0
