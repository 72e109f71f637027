WITH w AS (SELECT DISTINCT * FROM billing_webhooks
           WHERE event_type IN ('subscription.active', 'subscription.canceled')),
p AS (SELECT webhook_id, event_type, received_at,
        TRY_CAST(trim(json_extract_string(payload, '$.data.customer.external_id')) AS BIGINT) AS account_id,
        json_extract_string(payload, '$.data.customer.external_id') AS ext,
        lower(json_extract_string(payload, '$.data.product.name')) AS pname,
        json_extract_string(payload, '$.data.product.id') AS pid FROM w),
v AS (SELECT p.*, CASE WHEN pname LIKE '%starter%' THEN 'starter' WHEN pname LIKE '%pro%' THEN 'pro'
        WHEN pid IN ('5b0e2c1a-7d41-4f6e-9a83-1c2d3e4f5a61', '5b0e2c1a-7d41-4f6e-9a83-1c2d3e4f5a62') THEN 'starter'
        WHEN pid IN ('9e7d6c5b-4a39-4281-8f7e-6d5c4b3a2f11', '9e7d6c5b-4a39-4281-8f7e-6d5c4b3a2f12') THEN 'pro'
        ELSE 'unknown' END AS tier
      FROM p WHERE regexp_matches(ext, '^\s*[+-]?[0-9]+\s*$') AND account_id IN (SELECT id FROM accounts)),
last AS (SELECT account_id, arg_max(event_type, (received_at, webhook_id)) AS last_type, max(received_at) AS last_at,
           arg_max(tier, (received_at, webhook_id)) FILTER (WHERE event_type = 'subscription.active') AS active_tier
         FROM v GROUP BY 1)
SELECT a.id, coalesce(l.active_tier, a.subscription_tier) AS subscription_tier,
  CASE WHEN l.last_type = 'subscription.active' THEN 'active' WHEN l.last_type = 'subscription.canceled' THEN 'canceled'
       ELSE a.subscription_status END AS subscription_status,
  ((coalesce(l.last_at, a.subscription_updated_at)) AT TIME ZONE 'UTC') AS subscription_updated_at
FROM accounts a LEFT JOIN last l ON l.account_id = a.id
