SELECT order_id, customer_id, substr(order_id, 4) AS order_number,
       left(name, 30) || ' | ' || left(shipping_address, 60) || ' | ' || country AS shipping_label
FROM raw_orders LEFT JOIN raw_customers USING (customer_id)
