WITH moves AS (
  SELECT api_key, user_identifier, event_timestamp, package_version AS to_version,
    lag(package_version) OVER w AS from_version, row_number() OVER w AS place
  FROM analytics_events WHERE user_identifier IS NOT NULL
  WINDOW w AS (PARTITION BY api_key, user_identifier ORDER BY event_timestamp, received_at, id))
SELECT api_key, from_version, to_version, count(*) AS changes, count(DISTINCT user_identifier) AS users,
  max(event_timestamp) AS last_change
FROM moves WHERE place > 1 AND from_version IS DISTINCT FROM to_version GROUP BY ALL
