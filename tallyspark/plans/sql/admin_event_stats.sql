SELECT count(*) AS total_events, count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00') AS events_today,
  count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS events_7d,
  count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY) AS events_30d,
  count(DISTINCT package_name) AS distinct_packages, 0 AS processed, 0 AS pending FROM analytics_events
