WITH counts (table_name, rows_read, rows_rejected) AS (
    SELECT 'raw_customers', count(*), count(*) FILTER (
        length(customer_id) > 50 OR length(name) > 100 OR length(email) > 100 OR length(country) > 50
        OR length(segment) > 20)
    FROM raw_customers
    UNION ALL
    SELECT 'raw_events', count(*), count(*) FILTER (
        length(event_id) > 50 OR length(customer_id) > 50 OR length(event_type) > 20 OR length(source) > 50
        OR length(device) > 20 OR length(location) > 100)
    FROM raw_events
    UNION ALL
    SELECT 'raw_products', count(*), count(*) FILTER (
        length(product_id) > 50 OR length(name) > 100 OR length(category) > 50 OR length(supplier_id) > 50)
    FROM raw_products
    UNION ALL
    SELECT 'raw_orders', count(*), count(*) FILTER (
        length(order_id) > 50 OR length(customer_id) > 50 OR length(status) > 20 OR length(payment_method) > 20
        OR length(shipping_address) > 200)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', count(*), count(*) FILTER (
        length(order_id) > 50 OR length(product_id) > 50)
    FROM raw_order_items
)
SELECT table_name, rows_read, rows_read - rows_rejected AS rows_loaded, rows_rejected FROM counts
