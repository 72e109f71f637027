SELECT k.id AS key_id, k.package_name, substr(k."key", 1, 15) || '...' AS key_masked, k.is_active,
  k.user_id, a.email AS owner_email, a.subscription_tier AS owner_tier
FROM api_keys k LEFT JOIN accounts a ON a.id = k.user_id
