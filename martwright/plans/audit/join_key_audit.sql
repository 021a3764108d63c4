WITH children (relationship, has_key, partners) AS (
    SELECT 'event_customer', customer_id IS NOT NULL,
           (SELECT count(*) FROM raw_customers p WHERE p.customer_id = c.customer_id)
    FROM raw_events c
    UNION ALL
    SELECT 'order_customer', customer_id IS NOT NULL,
           (SELECT count(*) FROM raw_customers p WHERE p.customer_id = c.customer_id)
    FROM raw_orders c
    UNION ALL
    SELECT 'item_order', order_id IS NOT NULL,
           (SELECT count(*) FROM raw_orders p WHERE p.order_id = c.order_id)
    FROM raw_order_items c
    UNION ALL
    SELECT 'item_product', product_id IS NOT NULL,
           (SELECT count(*) FROM raw_products p WHERE p.product_id = c.product_id)
    FROM raw_order_items c
    UNION ALL
    SELECT 'order_rate', currency_code IS NOT NULL AND order_ts IS NOT NULL,
           (SELECT count(*) FROM bi_fx_rates p WHERE p.currency_code = c.currency_code AND rate_date = c.order_ts::DATE)
    FROM bi_orders c
),
relationships AS (
    SELECT unnest(['event_customer', 'order_customer', 'item_order', 'item_product', 'order_rate']) AS relationship
)
SELECT relationship, count(has_key) AS child_rows, count(*) FILTER (NOT has_key) AS null_key_rows,
       count(*) FILTER (has_key AND partners = 0) AS orphan_rows, count(*) FILTER (partners > 1) AS multiplied_rows,
       coalesce(sum(partners), 0)::BIGINT AS matched_pairs
FROM relationships LEFT JOIN children USING (relationship)
GROUP BY relationship
