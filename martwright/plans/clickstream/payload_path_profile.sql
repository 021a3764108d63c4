-- Holds for payloads that repeat no key: DuckDB takes the first of repeated keys, the job the last.
WITH RECURSIVE nodes AS (
    SELECT '$' AS json_path, if(json_valid(event_payload), event_payload, NULL)::JSON AS node, event_ts
    FROM bi_raw_events
    UNION ALL
    SELECT json_path || '.' || unnest(json_keys(node)), coalesce(unnest(json_extract(node, '$.*')), 'null'), event_ts
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT json_path,
       CASE WHEN node IS NULL THEN 'invalid'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
            ELSE 'number' END AS value_type,
       count(*) AS event_count, min(event_ts) AS first_seen_ts, max(event_ts) AS last_seen_ts
FROM nodes
WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
GROUP BY 1, 2
