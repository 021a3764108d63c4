WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE quantity > 0)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id, b.product_id AS companion_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS companion_rank,
       count(*) AS baskets_together, a.popularity AS product_baskets, b.popularity AS companion_baskets,
       count(*) / a.popularity AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM baskets) / b.popularity AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.popularity, b.popularity
QUALIFY companion_rank <= 5
