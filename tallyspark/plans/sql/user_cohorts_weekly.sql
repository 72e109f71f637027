WITH weeks AS (
  SELECT DISTINCT k.user_id, e.user_identifier, CAST(date_trunc('week', e.event_timestamp) AS DATE) AS week
  FROM analytics_events e JOIN api_keys k ON k.key = e.api_key WHERE e.user_identifier IS NOT NULL),
started AS (SELECT user_id, user_identifier, min(week) AS cohort_week FROM weeks GROUP BY 1, 2),
sizes AS (SELECT user_id, cohort_week, count(*) AS cohort_size FROM started GROUP BY 1, 2),
active AS (
  SELECT user_id, cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS weeks_since, count(*) AS active_users
  FROM weeks JOIN started USING (user_id, user_identifier) GROUP BY 1, 2, 3)
SELECT user_id, cohort_week, weeks_since, cohort_size, active_users, active_users * 100.0 / cohort_size AS retention_percent
FROM active JOIN sizes USING (user_id, cohort_week)
