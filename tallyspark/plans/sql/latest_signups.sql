SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, email,
  ((created_at) AT TIME ZONE 'UTC') AS created_at FROM email_signups ORDER BY created_at DESC, id DESC LIMIT 10
