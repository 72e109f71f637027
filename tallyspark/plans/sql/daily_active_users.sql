SELECT k.user_id, CAST(e.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, count(DISTINCT e.user_identifier) AS active_users
FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' AND e.user_identifier IS NOT NULL GROUP BY 1, 2
