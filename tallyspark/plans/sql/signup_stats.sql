SELECT count(*) AS total, count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00') AS today,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS last_7_days,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY) AS last_30_days FROM email_signups
