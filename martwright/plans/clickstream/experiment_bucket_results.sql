-- Holds for payloads that repeat no key: DuckDB takes the first of repeated keys, the job the last.
WITH parsed AS (
    -- Amounts are put in quotes, or DuckDB would read them as doubles and lose their cents.
    SELECT *, regexp_replace(if(json_valid(event_payload), event_payload, NULL),
                             '("value"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') AS doc
    FROM bi_raw_events
    WHERE event_ts >= DATE '2024-05-31' - 30
),
users AS (
    SELECT max(doc ->> '$.experiment.bucket') AS experiment_bucket,
           count(DISTINCT doc ->> '$.experiment.bucket') AS buckets_seen,
           coalesce(sum(try_cast(doc ->> '$.commerce.value' AS DECIMAL(18, 2))), 0) AS revenue
    FROM parsed WHERE user_id IS NOT NULL GROUP BY user_id
),
buckets AS (
    SELECT experiment_bucket, count(*) AS user_count, count(*) FILTER (buckets_seen > 1) AS mixed_users,
           count(*) FILTER (revenue > 0) AS buyers, sum(revenue) AS total_revenue,
           buyers / user_count AS conversion_rate
    FROM users WHERE buckets_seen > 0 GROUP BY experiment_bucket
)
SELECT *, conversion_rate / (SELECT nullif(conversion_rate, 0) FROM buckets WHERE experiment_bucket = 'control') AS lift
FROM buckets
