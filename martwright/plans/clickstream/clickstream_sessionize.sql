WITH numbered AS (
    SELECT user_id, row_number() OVER timeline AS rn, event_id, event_ts, event_type,
           coalesce(date_trunc('minute', event_ts) - INTERVAL 30 MINUTE
                    > date_trunc('minute', lag(event_ts) OVER timeline), true)::INT AS is_new_session
    FROM bi_raw_events
    WHERE event_ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id NULLS LAST, event_type NULLS LAST)
)
SELECT *, (sum(is_new_session) OVER (PARTITION BY user_id ORDER BY rn))::BIGINT AS session_seq FROM numbered
