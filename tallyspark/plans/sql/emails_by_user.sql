SELECT user_id, rank, id, email_type, status, ((sent_at) AT TIME ZONE 'UTC') AS sent_at FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY sent_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank
  FROM emails WHERE user_id IS NOT NULL) WHERE rank <= 50
