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
),
paired AS (
    SELECT order_id, coalesce(s.n, 0) AS source_rows, coalesce(c.n, 0) AS copy_rows,
           concat_ws(',',
               if(s.customer_id IS DISTINCT FROM c.customer_id, 'customer_id', NULL),
               if(s.order_date IS DISTINCT FROM c.order_date, 'order_date', NULL),
               if(s.payment_method IS DISTINCT FROM c.payment_method, 'payment_method', NULL),
               if(s.shipping_address IS DISTINCT FROM c.shipping_address, 'shipping_address', NULL),
               if(s.status IS DISTINCT FROM c.status, 'status', NULL),
               if(s.total_amount IS DISTINCT FROM c.total_amount, 'total_amount', NULL)) AS differing
    FROM (SELECT DISTINCT ON (order_id) *, count(*) OVER (PARTITION BY order_id) AS n FROM raw_orders) s
    FULL JOIN (SELECT DISTINCT ON (order_id) *, count(*) OVER (PARTITION BY order_id) AS n FROM copied) c
        USING (order_id)
    WHERE order_id IS NOT NULL
)
SELECT order_id, source_rows, copy_rows,
       CASE WHEN copy_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
            WHEN source_rows > 1 OR copy_rows > 1 THEN 'repeated' WHEN differing = '' THEN 'equal'
            ELSE 'changed' END AS verdict,
       if(verdict = 'changed', differing, NULL) AS changed_columns
FROM paired
