-- the key with the lowest id, newest first
SELECT id, api_key, session_id, ((event_timestamp) AT TIME ZONE 'UTC') AS event_timestamp, ((received_at) AT TIME ZONE 'UTC') AS received_at
FROM analytics_events WHERE api_key = (SELECT "key" FROM api_keys ORDER BY id LIMIT 1)
ORDER BY event_timestamp DESC, id
