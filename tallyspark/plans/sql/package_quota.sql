WITH c AS (SELECT a.id AS user_id, count(k.id) AS current_count,
  CAST(CASE WHEN a.subscription_status = 'active' AND a.subscription_tier IN ('free', 'starter') THEN 1
       WHEN a.subscription_status = 'active' AND a.subscription_tier IN ('pro', 'enterprise') THEN -1 ELSE 0 END AS INTEGER)
    AS package_limit
  FROM accounts a LEFT JOIN api_keys k ON k.user_id = a.id GROUP BY a.id, a.subscription_status, a.subscription_tier)
SELECT user_id, current_count, package_limit, package_limit = -1 OR current_count < package_limit AS can_create,
  CASE WHEN package_limit = -1 OR current_count < package_limit THEN NULL
       WHEN package_limit = 0 THEN 'no_subscription' ELSE 'limit_reached' END AS reason
FROM c
