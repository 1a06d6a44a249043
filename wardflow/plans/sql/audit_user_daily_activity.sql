WITH u AS (SELECT DISTINCT ON (event_id) * FROM audit_events)
SELECT user_identity.email AS user_email, event_date, count(*) AS events,
       count(*) FILTER (WHERE action_name IN ('getTable', 'readTable')) AS table_reads,
       count(DISTINCT request_params['table_full_name']) AS distinct_tables, count(*) FILTER (WHERE response_status = 403) AS denied
FROM u GROUP BY ALL
