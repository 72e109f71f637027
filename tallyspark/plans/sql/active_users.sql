-- period [as_of - 7 days, as_of], both ends closed
SELECT o.user_id, coalesce(c.n, 0) AS active_users
FROM (SELECT DISTINCT user_id FROM api_keys) o LEFT JOIN (
  SELECT k.user_id, count(DISTINCT e.user_identifier) AS n FROM analytics_events e JOIN api_keys k ON e.api_key = k."key"
  WHERE e.event_timestamp BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY 1) c USING (user_id)
