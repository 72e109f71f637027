SELECT count(*) AS total_users, count(*) FILTER (WHERE is_active AND is_verified) AS active_verified,
  count(*) FILTER (WHERE is_verified) AS verified, count(*) FILTER (WHERE is_admin) AS admins FROM accounts
