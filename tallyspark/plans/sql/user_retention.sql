WITH pu AS (
  SELECT user_id, user_identifier, min(event_timestamp) AS fs,
         max(CASE WHEN event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' THEN 1 ELSE 0 END) AS active,
         count(DISTINCT session_id) FILTER (WHERE event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00') AS s
  FROM (SELECT k.user_id, e.* FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.user_identifier IS NOT NULL) GROUP BY 1, 2),
po AS (SELECT user_id, count(*) AS total_users, count(*) FILTER (WHERE fs >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND fs < TIMESTAMPTZ '2025-06-02 00:00:00+00') AS new_users,
         avg(s) AS a, count(*) FILTER (WHERE s = 1) AS single_session_users,
         count(*) FILTER (WHERE s > 1) AS multi_session_users, count(*) FILTER (WHERE s >= 10) AS power_users
       FROM pu WHERE active = 1 GROUP BY 1)
SELECT o.user_id, coalesce(total_users, 0) AS total_users, coalesce(new_users, 0) AS new_users,
  greatest(0, coalesce(total_users, 0) - coalesce(new_users, 0)) AS returning_users,
  round((coalesce(total_users, 0) - coalesce(new_users, 0)) * 100.0 / greatest(1, coalesce(total_users, 0)), 2)
    AS retention_rate,
  round(coalesce(a, 0.0), 2) AS avg_sessions_per_user, coalesce(single_session_users, 0) AS single_session_users,
  coalesce(multi_session_users, 0) AS multi_session_users, coalesce(power_users, 0) AS power_users
FROM (SELECT DISTINCT user_id FROM api_keys) o LEFT JOIN po USING (user_id)
