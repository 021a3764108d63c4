WITH lasting AS (
    SELECT *, change_type <> 'D' AS present FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
altering AS (
    FROM lasting
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY present <> lag(present, 1, false) OVER timeline
         OR present AND (name IS DISTINCT FROM lag(name) OVER timeline
                         OR country IS DISTINCT FROM lag(country) OVER timeline
                         OR segment IS DISTINCT FROM lag(segment) OVER timeline)
)
SELECT customer_id, name, country, segment, changed_at AS valid_from,
       lead(changed_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
FROM altering
QUALIFY present
