WITH daily AS (
  SELECT k.user_id, CAST(e.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
         count(DISTINCT (e.package_name, e.session_id)) AS sessions,
         count(DISTINCT e.user_identifier) AS unique_users
  FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY 1, 2),
b AS (SELECT user_id, day AS bucket_start, sum(events) AS events, sum(sessions) AS sessions,
             max(unique_users) AS unique_users FROM daily GROUP BY 1, 2),
spine AS (SELECT CAST(g AS DATE) AS bucket_start FROM generate_series(DATE '2025-05-02', DATE '2025-06-01', INTERVAL 1 DAY) t(g))
SELECT o.user_id, s.bucket_start, coalesce(b.events, 0) AS events, coalesce(b.sessions, 0) AS sessions,
       coalesce(b.unique_users, 0) AS unique_users
FROM (SELECT DISTINCT user_id FROM api_keys) o CROSS JOIN spine s LEFT JOIN b ON b.user_id = o.user_id AND b.bucket_start = s.bucket_start
