WITH d AS (SELECT k.user_id, e.entry_point AS event_type, CAST(e.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS bucket_start, count(*) AS n
  FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.entry_point IS NOT NULL AND e.extra_data IS NOT NULL AND e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY 1, 2, 3),
t AS (SELECT unnest(['user_login', 'feature_used', 'export_csv', 'plugin.loaded', 'User_Login', 'never_sent']) AS event_type),
s AS (SELECT CAST(g AS DATE) AS bucket_start FROM generate_series(DATE '2025-05-02', DATE '2025-06-01', INTERVAL 1 DAY) x(g))
SELECT o.user_id, t.event_type, s.bucket_start, coalesce(d.n, 0) AS count
FROM (SELECT DISTINCT user_id FROM api_keys) o CROSS JOIN t CROSS JOIN s
LEFT JOIN d ON d.user_id = o.user_id AND d.event_type = t.event_type AND d.bucket_start = s.bucket_start
