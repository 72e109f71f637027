-- the owner of the lowest key id, all time
SELECT e.id, e.api_key, e.package_name, ((e.event_timestamp) AT TIME ZONE 'UTC') AS event_timestamp
FROM analytics_events e
WHERE e.api_key IN (SELECT "key" FROM api_keys
                    WHERE user_id = (SELECT user_id FROM api_keys ORDER BY id LIMIT 1))
