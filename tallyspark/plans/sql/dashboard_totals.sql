WITH ev AS (SELECT k.user_id, k.id AS key_id, e.* FROM analytics_events e JOIN api_keys k ON e.api_key = k."key"),
ch AS (SELECT user_id, CASE WHEN count(*) FILTER (WHERE event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00') = 0 AND count(*) > 0
                            THEN DATE '2025-03-03' ELSE DATE '2025-05-02' END AS range_start
       FROM ev GROUP BY 1),
agg AS (
  SELECT ev.key_id,
    count(*) FILTER (WHERE ev.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00') AS total_events,
    count(DISTINCT ev.session_id) FILTER (WHERE ev.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00') AS total_sessions,
    count(DISTINCT ev.user_identifier) FILTER (WHERE ev.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00') AS unique_users,
    count(DISTINCT CAST(ev.event_timestamp AT TIME ZONE 'UTC' AS DATE)) FILTER (WHERE ev.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00') AS active_days,
    count(DISTINCT regexp_replace(ev.python_version, '^([0-9]+\.[0-9]+).*$', '\1', 's')) AS python_versions,
    count(DISTINCT ev.os_type) AS operating_systems
  FROM ev JOIN ch USING (user_id) WHERE CAST(ev.event_timestamp AT TIME ZONE 'UTC' AS DATE) >= ch.range_start GROUP BY 1),
ov AS (
SELECT k.id AS key_id, k.package_name, k."key" AS api_key, coalesce(a.total_events, 0) AS total_events,
  coalesce(a.total_sessions, 0) AS total_sessions, coalesce(a.unique_users, 0) AS unique_users,
  coalesce(a.active_days, 0) AS active_days,
  round(coalesce(a.total_events, 0) / greatest(1, coalesce(a.active_days, 0)), 2) AS avg_daily_events,
  coalesce(a.python_versions, 0) AS python_versions, coalesce(a.operating_systems, 0) AS operating_systems,
  coalesce(ch.range_start, DATE '2025-05-02') AS range_start, DATE '2025-06-01' AS range_end, k.user_id
FROM api_keys k LEFT JOIN ch ON ch.user_id = k.user_id LEFT JOIN agg a ON a.key_id = k.id)
SELECT user_id, sum(total_events) AS total_events, sum(total_sessions) AS total_sessions,
       sum(unique_users) AS total_unique_users, count(*) AS total_packages,
       round(avg(avg_daily_events), 2) AS avg_daily_events
FROM ov GROUP BY user_id
