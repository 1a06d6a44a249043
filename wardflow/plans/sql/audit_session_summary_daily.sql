WITH sessions AS (
WITH u AS (SELECT DISTINCT ON (event_id) * FROM audit_events), e AS (
  SELECT user_identity.email AS user_email, event_id, event_time, action_name, request_params['table_full_name'] AS t FROM u WHERE user_identity.email IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s FROM e WINDOW w AS (PARTITION BY user_email ORDER BY event_time, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_email ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_email, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE action_name IN ('getTable', 'readTable')) AS table_reads, count(DISTINCT t) AS distinct_tables
FROM n GROUP BY user_email, sid
)
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT user_email) AS users,
       avg(epoch_us(session_end) - epoch_us(session_start)) / 1000000 AS avg_session_seconds,
       avg(events) AS avg_events, avg(table_reads) AS avg_table_reads
FROM sessions GROUP BY ALL
