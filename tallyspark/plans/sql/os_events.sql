SELECT api_key, os_type, count(*) AS total_events, count(DISTINCT session_id) AS unique_sessions
FROM analytics_events WHERE event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY 1, 2
