WITH u AS (SELECT DISTINCT ON (event_id) * FROM audit_events)
SELECT event_id, event_time, event_date, service_name, action_name, user_identity.email AS user_email, request_params['table_full_name'] AS table_accessed,
       request_params['operation'] AS operation, request_params['workspace_id'] AS workspace_id, response_status FROM u
