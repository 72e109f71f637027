SELECT a.id AS user_id, a.is_active, a.is_verified, a.is_admin,
  coalesce(a.subscription_status = 'active', false) AS active_subscription,
  EXISTS (SELECT 1 FROM api_keys k WHERE k.user_id = a.id AND k.is_active) AS has_active_key
FROM accounts a
