WITH ak AS (SELECT * FROM api_keys WHERE is_active),
pk AS (SELECT ak.user_id, ak.id, count(e.id) AS n,
              count(DISTINCT e.session_id) FILTER (WHERE e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00') AS s30
       FROM ak LEFT JOIN analytics_events e ON e.api_key = ak."key" GROUP BY 1, 2)
SELECT user_id, count(*) AS total_packages, sum(n) AS total_events_all_time, sum(s30) AS total_sessions_30d
FROM pk GROUP BY 1
