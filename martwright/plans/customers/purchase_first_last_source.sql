SELECT customer_id, event_id, event_date, revenue,
       coalesce(first_value(source IGNORE NULLS) OVER so_far, 'direct') AS first_source,
       coalesce(last_value(source IGNORE NULLS) OVER so_far, 'direct') AS last_source
FROM raw_events
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
WINDOW so_far AS (
    PARTITION BY customer_id ORDER BY event_date, event_id NULLS LAST, source NULLS LAST ROWS UNBOUNDED PRECEDING
)
QUALIFY event_type = 'purchase'
