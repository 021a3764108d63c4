WITH lines (row_kind, from_date, to_date) AS (
    SELECT 'range', range::DATE, (range + INTERVAL 1 MONTH)::DATE
    FROM range(DATE '2023-06-01', DATE '2024-06-01', INTERVAL 1 MONTH)
    UNION ALL
    VALUES ('read', DATE '2023-05-15', DATE '2023-07-15'),
           ('read', DATE '2024-01-10', DATE '2024-01-20'),
           ('read', DATE '2024-04-15', DATE '2032-01-01'),
           ('default', NULL, NULL),
           ('archive', NULL, NULL)
),
placed AS (
    SELECT *, CASE WHEN order_date < DATE '2023-06-01' THEN 'archive'
                   WHEN order_date < DATE '2024-06-01' THEN 'month'
                   ELSE 'default' END AS place
    FROM raw_orders
)
SELECT row_kind, from_date, to_date, count(place) AS row_count, sum(total_amount)::DECIMAL(28, 2) AS total_amount
FROM lines
LEFT JOIN placed ON place = row_kind OR place <> 'archive' AND order_date >= from_date AND order_date < to_date
GROUP BY ALL
