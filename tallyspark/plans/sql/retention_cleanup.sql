SELECT id, api_key, ((event_timestamp) AT TIME ZONE 'UTC') AS event_timestamp, ((received_at) AT TIME ZONE 'UTC') AS received_at
FROM analytics_events
WHERE NOT (event_timestamp < TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY AND api_key IN (SELECT "key" FROM (SELECT k.id AS key_id, k."key", k.package_name, k.user_id FROM api_keys k JOIN accounts a ON a.id = k.user_id
 WHERE a.subscription_tier = 'free') f))
