SELECT count(*) FILTER (WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2025-05-31') AS signups FROM email_signups
