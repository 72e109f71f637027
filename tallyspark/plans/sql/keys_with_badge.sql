SELECT k.id AS key_id, k.package_name, b.badge_uuid, b.is_public
FROM api_keys k LEFT JOIN badges b ON b.api_key_id = k.id
