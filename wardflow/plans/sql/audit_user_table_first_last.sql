WITH u AS (SELECT DISTINCT ON (event_id) * FROM audit_events)
SELECT user_identity.email AS user_email, request_params['table_full_name'] AS table_accessed, min(event_time) AS first_read, max(event_time) AS last_read,
       count(DISTINCT event_date) AS read_days, count(*) AS reads
FROM u WHERE action_name IN ('getTable', 'readTable') AND user_identity.email IS NOT NULL AND request_params['table_full_name'] IS NOT NULL GROUP BY ALL
