SELECT a.id AS user_id, a.email, ((a.created_at) AT TIME ZONE 'UTC') AS created_at FROM accounts a
WHERE a.is_verified AND a.is_active AND a.created_at <= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 48 HOUR
  AND NOT EXISTS (SELECT 1 FROM emails m WHERE m.user_id = a.id AND m.email_type = 'welcome' AND m.status = 'sent')
