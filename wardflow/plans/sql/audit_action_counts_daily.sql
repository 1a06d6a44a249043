WITH u AS (SELECT DISTINCT ON (event_id) * FROM audit_events)
SELECT event_date, service_name, action_name, count(*) AS events,
       count(*) FILTER (WHERE response_status = 403) AS denied, count(*) FILTER (WHERE response_status = 404) AS not_found,
       count(DISTINCT user_identity.email) AS users FROM u GROUP BY ALL
