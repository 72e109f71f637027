SELECT CAST(row_number() OVER (ORDER BY k.created_at DESC, k.id DESC) AS INTEGER) AS rank, k.id AS key_id,
  k.package_name, a.email AS owner_email, ((k.created_at) AT TIME ZONE 'UTC') AS created_at
FROM api_keys k LEFT JOIN accounts a ON a.id = k.user_id ORDER BY k.created_at DESC, k.id DESC LIMIT 5
