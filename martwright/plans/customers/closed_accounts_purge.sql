WITH closed AS (
    SELECT customer_id FROM customer_changes GROUP BY 1 HAVING arg_max(change_type, (changed_at, change_id)) = 'D'
),
erased_orders AS (
    SELECT order_id FROM raw_orders GROUP BY 1 HAVING bool_and((customer_id IN (FROM closed)) IS TRUE)
),
stored (table_name, id, goes, altered) AS (
    SELECT 'raw_customers', customer_id, customer_id IN (FROM closed), false FROM raw_customers
    UNION ALL SELECT 'raw_events', customer_id, customer_id IN (FROM closed), false FROM raw_events
    UNION ALL SELECT 'raw_orders', customer_id, customer_id IN (FROM closed), false FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_id, order_id IN (FROM erased_orders), false FROM raw_order_items
    UNION ALL SELECT 'bi_raw_events', user_id, user_id IN (FROM closed), false FROM bi_raw_events
    UNION ALL SELECT 'customer_referrals', customer_id, customer_id IN (FROM closed),
                     (referrer_id IN (FROM closed)) IS TRUE FROM customer_referrals
)
SELECT table_name, count(altered) AS rows_before, count(*) FILTER (goes) AS rows_removed,
       count(*) FILTER (altered AND goes IS NOT TRUE) AS rows_changed, rows_before - rows_removed AS rows_after,
       count(DISTINCT id) FILTER (goes IS NOT TRUE) AS ids_after
FROM unnest(['raw_customers', 'raw_events', 'raw_orders', 'raw_order_items', 'bi_raw_events', 'customer_referrals'])
    AS purged (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY 1
