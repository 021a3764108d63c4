WITH moments (as_of_ts) AS (
    VALUES (TIMESTAMP '2023-01-01'), (TIMESTAMP '2024-01-01'), (TIMESTAMP '2024-05-31 12:00:00')
)
SELECT as_of_ts, customer_id, name, country, segment
FROM customer_changes JOIN moments ON changed_at <= as_of_ts
QUALIFY row_number() OVER (PARTITION BY as_of_ts, customer_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'D'
