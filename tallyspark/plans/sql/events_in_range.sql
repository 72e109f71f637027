SELECT o.user_id, coalesce(c.n, 0) AS total_events
FROM (SELECT DISTINCT user_id FROM api_keys) o LEFT JOIN (SELECT k.user_id, count(*) AS n FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY 1) c
USING (user_id)
