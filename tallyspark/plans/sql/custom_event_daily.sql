SELECT k.user_id, CAST(e.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, e.entry_point AS event_type, count(*) AS count
FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.entry_point IS NOT NULL AND e.extra_data IS NOT NULL AND e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' AND list_contains(['user_login', 'feature_used', 'export_csv', 'plugin.loaded', 'User_Login', 'never_sent'], e.entry_point) GROUP BY 1, 2, 3
