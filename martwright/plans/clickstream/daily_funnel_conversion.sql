-- Holds for payloads that repeat no key: DuckDB takes the first of repeated keys, the job the last.
WITH parsed AS (
    -- Amounts are put in quotes, or DuckDB would read them as doubles and lose their cents.
    SELECT *, regexp_replace(if(json_valid(event_payload), event_payload, NULL),
                             '("value"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') AS doc
    FROM bi_raw_events
    WHERE event_ts >= DATE '2024-05-31' - 30
),
starts AS (
    SELECT user_id, event_ts AS opened_at FROM (SELECT DISTINCT user_id, event_ts FROM parsed)
    QUALIFY coalesce(date_trunc('minute', event_ts) - INTERVAL 30 MINUTE
                     > date_trunc('minute', lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)), true)
),
sessions AS (
    SELECT e.user_id, opened_at AS session_start_ts, max(doc ->> '$.device.os') AS device_os,
           count(*) FILTER (event_type = 'ADD_TO_CART') AS add_to_cart_events,
           count(*) FILTER (event_type = 'CHECKOUT') AS checkout_events,
           coalesce(sum(try_cast(doc ->> '$.commerce.value' AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS session_revenue
    FROM parsed e ASOF JOIN starts s ON e.user_id IS NOT DISTINCT FROM s.user_id AND event_ts >= opened_at
    GROUP BY 1, 2
)
SELECT session_start_ts::DATE AS session_date, device_os, count(*) AS session_count,
       count(*) FILTER (session_revenue > 0) AS purchased,
       count(*) FILTER (session_revenue <= 0 AND checkout_events > 0) AS checkout_drop,
       count(*) FILTER (session_revenue <= 0 AND checkout_events = 0 AND add_to_cart_events > 0) AS cart_drop,
       session_count - purchased - checkout_drop - cart_drop AS browse_only,
       sum(session_revenue) AS total_revenue, purchased / session_count AS conversion_rate
FROM sessions
GROUP BY 1, 2
