SELECT
  (SELECT count(*) FROM accounts) AS total_users,
  (SELECT count(*) FROM accounts WHERE is_active AND is_verified) AS active_verified_users,
  (SELECT count(*) FROM api_keys) AS total_api_keys,
  (SELECT count(DISTINCT package_name) FROM api_keys) AS distinct_packages,
  (SELECT count(*) FROM analytics_events) AS total_events,
  (SELECT count(*) FROM accounts WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS new_users_7d,
  (SELECT count(*) FROM api_keys WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS new_keys_7d,
  (SELECT count(*) FROM analytics_events WHERE received_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS new_events_7d
