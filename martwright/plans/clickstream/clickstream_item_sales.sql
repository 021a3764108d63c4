-- Holds for payloads that repeat no key: DuckDB takes the first of repeated keys, the job the last.
WITH elements AS (
    SELECT *, unnest(json_extract(if(json_valid(event_payload), event_payload, NULL), '$.commerce.items[*]')) AS item
    FROM bi_raw_events
    WHERE event_type IN ('PURCHASE', 'REFUND')
),
items AS (
    SELECT event_ts::DATE AS event_date, user_id, event_type = 'PURCHASE' AS bought,
           if(json_type(item, '$.sku') = 'VARCHAR', item ->> '$.sku', NULL) AS product_id,
           if(json_type(item, '$.qty') IN ('BIGINT', 'UBIGINT'), try_cast(item ->> '$.qty' AS INT), NULL) AS units
    FROM elements
)
SELECT event_date, product_id, (SELECT max(category) FROM raw_products p WHERE p.product_id = i.product_id) AS category,
       count(*) AS item_count, coalesce(sum(units) FILTER (bought), 0)::BIGINT AS units_bought,
       coalesce(sum(units) FILTER (NOT bought), 0)::BIGINT AS units_refunded,
       count(DISTINCT user_id) FILTER (bought) AS buyers
FROM items i
GROUP BY 1, 2
