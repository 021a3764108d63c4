WITH described AS (
    SELECT 'raw_customers' AS table_name, * FROM (UNPIVOT (
        SELECT (count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT)
        FROM raw_customers) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'raw_events' AS table_name, * FROM (UNPIVOT (
        SELECT (count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT)
        FROM raw_events) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'raw_products' AS table_name, * FROM (UNPIVOT (
        SELECT (count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT)
        FROM raw_products) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'raw_orders' AS table_name, * FROM (UNPIVOT (
        SELECT (count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT)
        FROM raw_orders) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'raw_order_items' AS table_name, * FROM (UNPIVOT (
        SELECT (count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT)
        FROM raw_order_items) ON COLUMNS(*) INTO NAME column_name VALUE figures)
)
SELECT table_name, column_name, figures[1] AS row_count, figures[1] - figures[2] AS null_count,
       figures[3] AS distinct_count, figures[4] AS min_value, figures[5] AS max_value
FROM described
