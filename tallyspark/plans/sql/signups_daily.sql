SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS signups FROM email_signups
WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1
