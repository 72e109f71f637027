WITH u AS (SELECT a.id AS user_id, a.subscription_tier, count(k.id) AS api_keys_used,
  count(DISTINCT k.package_name) AS packages_used FROM accounts a LEFT JOIN api_keys k ON k.user_id = a.id
  GROUP BY a.id, a.subscription_tier),
l AS (SELECT *, CAST(CASE subscription_tier WHEN 'free' THEN 1 WHEN 'starter' THEN 1 WHEN 'pro' THEN 10 ELSE 0 END AS INTEGER) AS max_api_keys, CAST(CASE subscription_tier WHEN 'free' THEN 1 WHEN 'starter' THEN 1 WHEN 'pro' THEN 10 ELSE 0 END AS INTEGER) AS max_packages,
  CAST(CASE subscription_tier WHEN 'free' THEN 3000 WHEN 'starter' THEN 10000 WHEN 'pro' THEN 100000 ELSE 0 END AS INTEGER) AS max_events_per_month, CAST(CASE subscription_tier WHEN 'free' THEN 7 WHEN 'starter' THEN -1 WHEN 'pro' THEN -1 ELSE 0 END AS INTEGER) AS data_retention_days FROM u)
SELECT user_id, subscription_tier, api_keys_used, packages_used, max_api_keys, max_packages, max_events_per_month,
  data_retention_days,
  CASE WHEN max_api_keys <> 0 THEN api_keys_used * 100.0 / max_api_keys ELSE 0.0 END AS api_keys_percent,
  CASE WHEN max_packages <> 0 THEN packages_used * 100.0 / max_packages ELSE 0.0 END AS packages_percent
FROM l
