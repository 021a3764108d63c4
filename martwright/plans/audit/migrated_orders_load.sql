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
)
SELECT left(order_id, 50) AS order_id, left(customer_id, 50) AS customer_id, day AS order_date,
       left(status, 20) AS status, amount AS total_amount, left(payment_method, 20) AS payment_method,
       left(shipping_address, 200) AS shipping_address, flag AS is_gift,
       concat_ws(',',
           if(length(order_id) > 50, 'order_id', NULL),
           if(length(customer_id) > 50, 'customer_id', NULL),
           if(date_text <> '' AND day IS NULL, 'order_date', NULL),
           if(length(status) > 20, 'status', NULL),
           if(amount_text <> '' AND amount IS NULL, 'total_amount', NULL),
           if(length(payment_method) > 20, 'payment_method', NULL),
           if(length(shipping_address) > 200, 'shipping_address', NULL),
           if(trim(is_gift, ' ') <> '' AND flag IS NULL, 'is_gift', NULL)) AS faulty_columns
FROM converted
