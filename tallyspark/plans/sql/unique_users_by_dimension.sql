-- dimension os_type
SELECT user_id, os_type AS dimension_value, count(DISTINCT user_identifier) AS unique_users,
  count(DISTINCT session_id) AS total_sessions,
  count(DISTINCT session_id) / count(DISTINCT user_identifier) AS sessions_per_user
FROM (SELECT k.user_id, e.* FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.user_identifier IS NOT NULL) WHERE event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY 1, 2
