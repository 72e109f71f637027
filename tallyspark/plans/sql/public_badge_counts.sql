SELECT b.badge_uuid, b.api_key_id AS key_id, coalesce(u.n, 0) AS unique_users
FROM badges b JOIN api_keys k ON k.id = b.api_key_id
LEFT JOIN (SELECT api_key, count(DISTINCT user_identifier) AS n FROM analytics_events GROUP BY 1) u
  ON u.api_key = k."key"
WHERE b.is_public
