SELECT api_key, entry_point, count(*) AS count FROM analytics_events e
WHERE e.entry_point IS NOT NULL AND e.extra_data IS NOT NULL AND event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY 1, 2
