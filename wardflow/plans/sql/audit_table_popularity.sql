WITH u AS (SELECT DISTINCT ON (event_id) * FROM audit_events)
SELECT request_params['table_full_name'] AS table_accessed, count(*) AS reads, count(DISTINCT user_identity.email) AS readers,
       min(event_time) AS first_read, max(event_time) AS last_read
FROM u WHERE action_name IN ('getTable', 'readTable') AND request_params['table_full_name'] IS NOT NULL
  AND event_date BETWEEN DATE '2024-12-15' - INTERVAL 30 DAY AND DATE '2024-12-15'
GROUP BY ALL
