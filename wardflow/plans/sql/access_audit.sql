SELECT event_time, user_identity.email AS user_email, request_params['table_full_name'] AS table_accessed, action_name
FROM audit_events WHERE action_name IN ('getTable', 'readTable') AND event_date >= DATE '2024-12-15' - INTERVAL 7 DAY
ORDER BY event_time DESC, user_email NULLS FIRST, table_accessed NULLS FIRST, action_name NULLS FIRST LIMIT 100
