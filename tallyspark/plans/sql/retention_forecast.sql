SELECT k.id AS key_id, k.key AS api_key, k.package_name, k.user_id, a.email,
       count(e.id) FILTER (WHERE e.event_timestamp < TIMESTAMP '2025-05-25 03:00:00') AS expiring_events,
       count(e.id) FILTER (WHERE e.event_timestamp >= TIMESTAMP '2025-05-25 03:00:00') AS remaining_events
FROM api_keys k JOIN accounts a ON a.id = k.user_id AND a.subscription_tier = 'free'
LEFT JOIN analytics_events e ON e.api_key = k.key
GROUP BY ALL
