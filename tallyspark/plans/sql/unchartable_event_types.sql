SELECT k.user_id, e.entry_point AS event_type, count(*) AS count
FROM analytics_events e JOIN api_keys k ON k.key = e.api_key
WHERE e.entry_point IS NOT NULL AND e.extra_data IS NOT NULL
  AND NOT regexp_full_match(e.entry_point, '[A-Za-z0-9_.-]{1,200}')
GROUP BY ALL
