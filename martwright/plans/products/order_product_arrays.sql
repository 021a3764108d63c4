SELECT order_id, coalesce(list_sort(list(product_id) FILTER (product_id IS NOT NULL)), []) AS product_ids,
       count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity
FROM raw_order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
