SELECT user_id, count(*) AS total_keys, count(*) FILTER (WHERE is_active) AS active_keys,
  count(*) FILTER (WHERE NOT is_active) AS inactive_keys, count(DISTINCT package_name) AS distinct_packages
FROM api_keys GROUP BY 1
