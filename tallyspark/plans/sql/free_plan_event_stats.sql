SELECT count(*) AS total_events, count(*) FILTER (WHERE event_timestamp < TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS old_events
FROM analytics_events WHERE api_key IN (SELECT "key" FROM (SELECT k.id AS key_id, k."key", k.package_name, k.user_id FROM api_keys k JOIN accounts a ON a.id = k.user_id
 WHERE a.subscription_tier = 'free') f)
