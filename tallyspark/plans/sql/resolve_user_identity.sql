SELECT id,
  CASE WHEN trim(user_identifier) <> '' THEN user_identifier
       WHEN trim(installation_id) <> '' THEN installation_id
       WHEN trim(fingerprint_hash) <> '' THEN fingerprint_hash END AS user_key,
  CASE WHEN trim(user_identifier) <> '' THEN 'user_identifier'
       WHEN trim(installation_id) <> '' THEN 'installation_id'
       WHEN trim(fingerprint_hash) <> '' THEN 'fingerprint_hash' END AS source
FROM analytics_events
