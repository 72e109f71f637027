-- per api_key in the default range: events, distinct sessions, distinct UTC days
SELECT api_key, count(*) AS total_events, count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS active_days
FROM analytics_events WHERE event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY api_key
