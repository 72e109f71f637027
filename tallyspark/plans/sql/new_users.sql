-- period [as_of - 30 days, as_of]; first-seen over the owner's events, all time
WITH fs AS (SELECT k.user_id, e.user_identifier, min(e.event_timestamp) AS first_seen
            FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.user_identifier IS NOT NULL GROUP BY 1, 2)
SELECT o.user_id, coalesce(c.n, 0) AS new_users
FROM (SELECT DISTINCT user_id FROM api_keys) o LEFT JOIN (
  SELECT user_id, count(*) AS n FROM fs WHERE first_seen BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY 1) c
USING (user_id)
