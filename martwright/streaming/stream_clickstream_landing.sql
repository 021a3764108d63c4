WITH checked AS (
    SELECT *,
           CASE WHEN event_id IS NULL THEN 'no_event_id'
                WHEN event_ts IS NULL THEN 'no_event_ts'
                WHEN json_type(if(json_valid(event_payload), event_payload, 'null')) <> 'OBJECT' THEN 'bad_payload'
           END AS fault
    FROM bi_raw_events
),
judged AS (
    SELECT event_ts::DATE AS event_date,
           coalesce(fault, if(row_number() OVER same_event = 1, 'landed', 'duplicate')) AS outcome
    FROM checked
    WINDOW same_event AS (PARTITION BY fault, event_id, user_id, event_ts)
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
