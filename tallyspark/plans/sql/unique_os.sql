SELECT api_key, count(DISTINCT os_type) AS unique_os
FROM analytics_events WHERE event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' GROUP BY 1
