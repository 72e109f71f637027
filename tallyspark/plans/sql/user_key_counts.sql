SELECT a.id AS user_id, a.email, ((a.created_at) AT TIME ZONE 'UTC') AS created_at, count(k.id) AS key_count
FROM accounts a LEFT JOIN api_keys k ON k.user_id = a.id GROUP BY a.id, a.email, a.created_at
ORDER BY a.created_at DESC, a.id
