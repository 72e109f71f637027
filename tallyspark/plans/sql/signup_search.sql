SELECT id, email, ((created_at) AT TIME ZONE 'UTC') AS created_at FROM email_signups
WHERE email LIKE '%0_0%@%' ORDER BY created_at DESC, id DESC
