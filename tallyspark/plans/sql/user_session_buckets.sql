WITH pu AS (
  SELECT k.user_id, e.user_identifier, count(DISTINCT e.session_id) AS s FROM analytics_events e JOIN api_keys k ON e.api_key = k."key"
  WHERE e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' AND e.user_identifier IS NOT NULL GROUP BY 1, 2)
SELECT o.user_id, coalesce(count(pu.s), 0) AS total_users,
       count(*) FILTER (WHERE pu.s = 1) AS single_session_users,
       count(*) FILTER (WHERE pu.s > 1) AS multi_session_users,
       count(*) FILTER (WHERE pu.s >= 10) AS power_users,
       coalesce(avg(pu.s), 0.0) AS avg_sessions_per_user
FROM (SELECT DISTINCT user_id FROM api_keys) o LEFT JOIN pu USING (user_id) GROUP BY o.user_id
