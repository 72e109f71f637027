SELECT id AS user_id, subscription_tier, CAST(CASE subscription_tier WHEN 'free' THEN 1 WHEN 'starter' THEN 1 WHEN 'pro' THEN 10 ELSE 0 END AS INTEGER) AS max_api_keys,
  CAST(CASE subscription_tier WHEN 'free' THEN 3000 WHEN 'starter' THEN 10000 WHEN 'pro' THEN 100000 ELSE 0 END AS INTEGER) AS max_events_per_month, CAST(CASE subscription_tier WHEN 'free' THEN 1 WHEN 'starter' THEN 1 WHEN 'pro' THEN 10 ELSE 0 END AS INTEGER) AS max_packages,
  CAST(CASE subscription_tier WHEN 'free' THEN 7 WHEN 'starter' THEN -1 WHEN 'pro' THEN -1 ELSE 0 END AS INTEGER) AS data_retention_days FROM accounts
