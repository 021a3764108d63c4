-- Holds for payloads that repeat no key: DuckDB takes the first of repeated keys, the job the last.
WITH parsed AS (
    -- Amounts are put in quotes, or DuckDB would read them as doubles and lose their cents.
    SELECT *, regexp_replace(if(json_valid(event_payload), event_payload, NULL),
                             '("value"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') AS doc
    FROM bi_raw_events
)
SELECT event_id, user_id, event_ts, event_type, doc IS NOT NULL AS payload_valid,
       doc ->> '$.device.os' AS device_os, doc ->> '$.device.app_version' AS app_version,
       doc ->> '$.page.url' AS page_url, doc ->> '$.experiment.bucket' AS experiment_bucket,
       try_cast(doc ->> '$.commerce.value' AS DECIMAL(18, 2)) AS commerce_value
FROM parsed
