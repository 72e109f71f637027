SELECT id AS user_id, email, ((created_at) AT TIME ZONE 'UTC') AS created_at FROM accounts
WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY ORDER BY created_at DESC, id
