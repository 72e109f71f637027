SELECT * FROM (SELECT k.id AS key_id, k."key", k.package_name, k.user_id FROM api_keys k JOIN accounts a ON a.id = k.user_id
 WHERE a.subscription_tier = 'free') f
