WITH counted AS (
    FROM raw_order_items
    WHERE order_id IN (SELECT order_id FROM raw_orders
                       WHERE order_date BETWEEN DATE '2024-03-03' AND DATE '2024-05-31'
                         AND status IS DISTINCT FROM 'CANCELLED')
),
stock AS (
    SELECT product_id, supplier_id, inventory,
           (SELECT coalesce(sum(quantity), 0) FROM counted c WHERE c.product_id = p.product_id)::BIGINT AS units_sold
    FROM raw_products p
)
SELECT *,
       CASE WHEN units_sold > 0
            THEN inventory::BIGINT * 90 // units_sold + (inventory::BIGINT * 90 % units_sold > 0)::INT
       END AS days_of_cover
FROM stock
