SELECT id, email, ((created_at) AT TIME ZONE 'UTC') AS created_at FROM email_signups
WHERE created_at BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00' ORDER BY created_at DESC, id DESC
