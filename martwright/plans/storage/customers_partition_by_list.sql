SELECT *,
       CASE WHEN country IN ('United States', 'Canada', 'Brazil') THEN 'americas'
            WHEN country IN ('Germany', 'France', 'Spain', 'United Kingdom') THEN 'europe'
            WHEN country IN ('Japan', 'India', 'Australia') THEN 'asia_pacific'
            ELSE 'default' END AS partition_name
FROM raw_customers
