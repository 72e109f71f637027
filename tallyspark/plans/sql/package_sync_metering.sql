SELECT a.id AS user_id, 'packages' AS name, CAST(a.id AS VARCHAR) AS external_customer_id,
  '{"packagesCount":' || count(k.id) || '}' AS metadata, count(k.id) AS packages_count
FROM accounts a LEFT JOIN api_keys k ON k.user_id = a.id WHERE a.is_active GROUP BY a.id
