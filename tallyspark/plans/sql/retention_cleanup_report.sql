SELECT
  (SELECT count(*) FROM analytics_events WHERE event_timestamp < TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY AND api_key IN (SELECT "key" FROM (SELECT k.id AS key_id, k."key", k.package_name, k.user_id FROM api_keys k JOIN accounts a ON a.id = k.user_id
 WHERE a.subscription_tier = 'free') f)) AS total_deleted,
  (SELECT count(*) FROM (SELECT k.id AS key_id, k."key", k.package_name, k.user_id FROM api_keys k JOIN accounts a ON a.id = k.user_id
 WHERE a.subscription_tier = 'free') f) AS keys_affected, (SELECT count(*) FROM (SELECT k.id AS key_id, k."key", k.package_name, k.user_id FROM api_keys k JOIN accounts a ON a.id = k.user_id
 WHERE a.subscription_tier = 'free') f) AS users_affected,
  ((TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AT TIME ZONE 'UTC') AS cutoff
