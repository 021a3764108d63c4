WITH converted AS (
    SELECT *, trim(order_date, ' ') AS date_text, trim(total_amount, ' ') AS amount_text,
           CASE WHEN date_text SIMILAR TO '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}'
                     AND date_text NOT LIKE '%0000%'
                THEN try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S'])::DATE END AS day,
           amount_text SIMILAR TO '-?\d+(\.\d+)?' AS is_number,
           if(is_number, try_cast(amount_text AS DECIMAL(10, 2)), NULL) AS amount,
           CASE WHEN lower(trim(is_gift, ' ')) IN ('true', 't', '1') THEN true
                WHEN lower(trim(is_gift, ' ')) IN ('false', 'f', '0') THEN false END AS flag
    FROM migrated_orders
),
losses (column_name, loss) AS (
    SELECT 'order_id',
           CASE WHEN order_id IS NULL THEN 'missing' WHEN length(order_id) > 50 THEN 'too_long' END
    FROM converted
    UNION ALL
    SELECT 'customer_id',
           CASE WHEN customer_id IS NULL THEN 'missing' WHEN length(customer_id) > 50 THEN 'too_long' END
    FROM converted
    UNION ALL
    SELECT 'status',
           CASE WHEN status IS NULL THEN 'missing' WHEN length(status) > 20 THEN 'too_long' END
    FROM converted
    UNION ALL
    SELECT 'payment_method',
           CASE WHEN payment_method IS NULL THEN 'missing' WHEN length(payment_method) > 20 THEN 'too_long' END
    FROM converted
    UNION ALL
    SELECT 'shipping_address',
           CASE WHEN shipping_address IS NULL THEN 'missing' WHEN length(shipping_address) > 200 THEN 'too_long' END
    FROM converted
    UNION ALL
    SELECT 'order_date', CASE WHEN coalesce(date_text, '') = '' THEN 'missing' WHEN day IS NULL THEN 'malformed' END
    FROM converted
    UNION ALL
    SELECT 'total_amount',
           CASE WHEN coalesce(amount_text, '') = '' THEN 'missing' WHEN NOT is_number THEN 'malformed'
                WHEN amount IS NULL THEN 'overflowed'
                WHEN length(rtrim(split_part(amount_text, '.', 2), '0')) > 2 THEN 'rounded' END
    FROM converted
    UNION ALL
    SELECT 'is_gift',
           CASE WHEN coalesce(trim(is_gift, ' '), '') = '' THEN 'missing' WHEN flag IS NULL THEN 'malformed' END
    FROM converted
)
SELECT column_name, count(losses.column_name) - count(loss) AS intact, count(*) FILTER (loss = 'missing') AS missing,
       count(*) FILTER (loss = 'malformed') AS malformed, count(*) FILTER (loss = 'overflowed') AS overflowed,
       count(*) FILTER (loss = 'rounded') AS rounded, count(*) FILTER (loss = 'too_long') AS too_long
FROM (DESCRIBE migrated_orders) LEFT JOIN losses USING (column_name)
GROUP BY column_name
