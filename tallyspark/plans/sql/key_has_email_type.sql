SELECT a.id AS user_id, t.email_type,
  EXISTS (SELECT 1 FROM emails m WHERE m.user_id = a.id AND m.email_type = t.email_type) AS has_any,
  EXISTS (SELECT 1 FROM emails m WHERE m.user_id = a.id AND m.email_type = t.email_type AND m.status = 'sent') AS has_sent
FROM accounts a CROSS JOIN (SELECT unnest(['verification', 'welcome', 'password_reset']) AS email_type) t
