WITH g AS (
  SELECT k.user_id, e.os_type AS os_type, count(*) AS total_events,
         count(DISTINCT e.session_id) AS unique_sessions
  FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY ALL)
SELECT *, CASE WHEN sum(total_events) OVER (PARTITION BY user_id) > 0 THEN round(total_events * 100.0 / sum(total_events) OVER (PARTITION BY user_id), 2) ELSE 0.0 END AS percentage_events, CASE WHEN sum(unique_sessions) OVER (PARTITION BY user_id) > 0 THEN round(unique_sessions * 100.0 / sum(unique_sessions) OVER (PARTITION BY user_id), 2) ELSE 0.0 END AS percentage_sessions
FROM g
