WITH f AS (SELECT id AS user_id,
  coalesce(subscription_status = 'active', false) AND coalesce(is_active, false) AND coalesce(is_verified, false) AS has_active,
  subscription_tier IS NOT NULL AS has_any,
  subscription_tier IS NOT NULL AND NOT coalesce(subscription_status = 'active', false) AS is_expired FROM accounts)
SELECT *, CASE WHEN has_active THEN 'active' WHEN is_expired THEN 'expired' ELSE 'none' END AS message_kind FROM f
