SELECT customer_id, string_agg(source, '|' ORDER BY first_seen NULLS LAST, source) AS source_list,
       count(source) AS source_count
FROM (SELECT customer_id, source, min(event_date) AS first_seen FROM raw_events GROUP BY ALL)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
