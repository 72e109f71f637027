SELECT email_type, status, rank, id, user_id, ((sent_at) AT TIME ZONE 'UTC') AS sent_at FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY email_type, status ORDER BY sent_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank
  FROM emails) WHERE rank <= 100
