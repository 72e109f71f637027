SELECT a.id AS user_id, a.email, count(k.id) AS package_count
FROM accounts a LEFT JOIN api_keys k ON k.user_id = a.id WHERE a.is_active GROUP BY a.id, a.email
