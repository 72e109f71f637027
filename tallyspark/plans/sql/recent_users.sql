SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id AS user_id, email,
  ((created_at) AT TIME ZONE 'UTC') AS created_at FROM accounts ORDER BY created_at DESC, id DESC LIMIT 5
