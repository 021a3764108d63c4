WITH converted AS (
    SELECT *, trim(order_date, ' ') AS date_text, trim(total_amount, ' ') AS amount_text,
           CASE WHEN date_text SIMILAR TO '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}'
                     AND date_text NOT LIKE '%0000%'
                THEN try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S'])::DATE END AS day,
           amount_text SIMILAR TO '-?\d+(\.\d+)?' AS is_number,
           if(is_number, try_cast(amount_text AS DECIMAL(10, 2)), NULL) AS amount
    FROM migrated_orders
),
copied AS (
    SELECT order_id, customer_id, day AS order_date, status, amount AS total_amount, payment_method, shipping_address
    FROM converted
)
SELECT * EXCLUDE (in_copy), count(*) FILTER (NOT in_copy) AS source_rows, count(*) FILTER (in_copy) AS copy_rows
FROM (SELECT *, false AS in_copy FROM raw_orders UNION ALL SELECT *, true FROM copied)
GROUP BY ALL
HAVING source_rows <> copy_rows
