SELECT o.user_id, coalesce(c.n, 0) AS unique_users
FROM (SELECT DISTINCT user_id FROM api_keys) o LEFT JOIN (SELECT k.user_id, count(DISTINCT e.user_identifier) AS n FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" GROUP BY 1) c
USING (user_id)
