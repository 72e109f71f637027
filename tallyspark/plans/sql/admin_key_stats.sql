SELECT count(*) AS total_keys, count(DISTINCT package_name) AS distinct_packages,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY) AS created_30d,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS created_7d FROM api_keys
