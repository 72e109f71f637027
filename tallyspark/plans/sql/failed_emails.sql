SELECT CAST(row_number() OVER (ORDER BY sent_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank, id, email_address,
  email_type, error_message, ((sent_at) AT TIME ZONE 'UTC') AS sent_at
FROM emails WHERE status = 'failed' ORDER BY sent_at DESC NULLS LAST, id DESC LIMIT 100
