WITH u AS (SELECT DISTINCT ON (event_id) * FROM audit_events)
SELECT user_identity.email AS user_email, request_params['table_full_name'] AS table_accessed, count(*) AS attempts, min(event_time) AS first_attempt,
       max(event_time) AS last_attempt, list_sort(list(DISTINCT action_name)) AS actions
FROM u WHERE response_status = 403 GROUP BY ALL
